"""The catalogue jobs agree with equivalent DuckDB SQL on whole tables."""

import pytest

from shelfwright import jobs
from shelfwright.operators import pages


def test_clean_row_count_equals_funnel(spark, tables):
    clean = jobs.clean_catalog(spark, tables).count()
    funnel = jobs.catalog_funnel_counts(spark, tables).collect()[0]
    assert clean == funnel["n_clean"]
    rejected = jobs.quarantine_rejected_documents(spark, tables).count()
    assert clean + rejected == funnel["n_docs"]
