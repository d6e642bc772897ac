"""Jobs over the small tables, and the pipeline's stages on odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chairtime.llm import jobs


def test_stages_take_what_the_last_one_kept(spark, sf001, documents, tmp_path):
    columns = jobs.read(spark, sf001, "documents").columns
    docs = jobs.read(spark, sf001, "documents").union(documents.select(columns))
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, sf001)
        assert name == "packing" or out.columns == columns
        out.write.parquet(str(tmp_path / str(n)))
        docs = spark.read.parquet(str(tmp_path / str(n)))
    assert docs.select("doc_id").distinct().count() > 100


def test_documents_without_an_id_or_with_a_shared_one_stay(spark):
    # Texts made up for the test.
    rows = [(None, "rain fell on the old harbour all night"), (None, "bread is sold at the corner from six"), (None, None)]
    rows += [(7, "the ferry leaves twice a day in winter"), (7, "nobody had seen the blue bicycle since")]
    copies = [(7, "the ferry leaves twice a day in winter"), (9, "nobody had seen the blue bicycle since"), (None, "bread is sold at the corner from six")]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_held_out_documents(spark, data_root, scale):
    """Nine of ten toxic or poor documents are found and 98 of 100 clean ones spared; tiny tables may miss one."""
    folder = f"{data_root}/{scale}"
    labels = jobs.read(spark, folder, "labels")
    for job, good, bad in ((jobs.quality_scores, "quality = 1", "quality = 0"), (jobs.toxicity_scores, "toxic = 0", "toxic = 1")):
        kind = good.split()[0]
        known = job(spark, folder).where("held_out").join(labels, "doc_id").withColumn("right", (F.col("predicted") == F.col(kind)).cast("int"))
        spared, clean = known.where(good).agg(F.sum("right"), F.count("*")).first()
        found, spoilt = known.where(bad).agg(F.sum("right"), F.count("*")).first()
        assert found >= min(0.9 * spoilt, spoilt - 1) and spared >= min(0.98 * clean, clean - 1), (kind, found, spoilt, spared, clean)
