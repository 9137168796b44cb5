"""The whole pipeline on the odd tables: every stage keeps columns and does its work."""

import corpus_pipeline
from station_profiles.llm.tables import read, saved


def test_stages(spark, odd):
    docs = read(spark, odd, "documents")
    columns, docs = docs.columns, docs.union(docs.limit(2))
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, odd), "stage")
        sizes.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > 0 and sizes[4] == sizes[5]
