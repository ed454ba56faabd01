from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Make a documents table from (doc_id, text) or (doc_id, text, source) rows."""
    def make(rows, extra=None):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "site", len(r[1] or "")) for r in rows]
        df = spark.createDataFrame(full, DOCUMENTS)
        for name in extra or ():
            df = df.selectExpr("*", f"'kept' as `{name}`")
        return df
    return make
