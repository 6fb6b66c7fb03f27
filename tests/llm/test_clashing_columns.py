"""Input columns that carry an operator's internal names come back as they were."""

from __future__ import annotations

from carelake.llm.lines import dedup_lines
from carelake.llm.repeats import cut_repeated_bytes, cut_repeated_words


def test_columns_named_doc_and_repeats(spark):
    docs = spark.createDataFrame([(1, "a b c d", "mine", 5), (2, "a b c d", "yours", 6)], "doc_id long, text string, doc string, repeats int")
    for out in (dedup_lines(docs), cut_repeated_bytes(docs, 4), cut_repeated_words(docs, 2)):
        assert sorted((r.doc_id, r.doc, r.repeats) for r in out.collect()) == [(1, "mine", 5), (2, "yours", 6)]
