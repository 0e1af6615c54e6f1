"""The corpus pipeline and its operators on empty tables, odd rows and planted copies."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chatlens.llm import collocations, edit_fingerprint, language_id, mixing, quality_model, repeated_text
from chatlens.llm.stored import stored

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")


@needs_tokenizer
def test_every_stage_takes_an_empty_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, sf001)
        assert out.count() == 0, name
        if name != "token ids":
            assert set(out.columns) == set(docs.columns), name


@pytest.mark.parametrize("job", [
    repeated_text.document_remainders, mixing.document_mix,
    language_id.document_languages, quality_model.document_quality, collocations.document_collocations,
])
def test_jobs_on_empty_tables(spark, sf001, tmp_path, job):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).count() == 0


def test_near_documents_of_an_empty_table(spark):
    assert edit_fingerprint.near_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@needs_tokenizer
def test_stages_act_on_what_the_one_before_kept(spark, sf001):
    """A null text, an empty one, a near copy and a password, all made up, among good documents."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    dice = random.Random(5)
    words = [f"{a}{b}" for a in ("riv", "sto", "lam", "gre", "hil", "sev") for b in ("er", "ne", "ps", "en", "ls")]
    said = " ".join(dice.choice(words) for _ in range(150))
    planted = [(-1, None), (-2, ""), (-3, said), (-4, said + " again"), (-5, " ".join(dice.choice(words) for _ in range(150)) + " password=Zk83hPq0Lm2xVb71")]
    docs = docs.unionByName(spark.createDataFrame(planted, "doc_id long, text string"), allowMissingColumns=True)
    stages = dict(corpus_pipeline.STAGES)
    good = stored(stages["quality rules"](spark, docs, sf001))
    kept = {r.doc_id for r in good.where("doc_id < 0").collect()}
    assert not kept & {-1, -2}
    # The rules are learned, so the later stages get all planted texts, whatever the rules say of them.
    good = good.where("doc_id > 0").unionByName(docs.where("doc_id in (-3, -4, -5)"))
    distinct = stored(stages["near duplicates"](spark, good, sf001))
    assert {r.doc_id for r in distinct.where("doc_id < 0").collect()} == {-4, -5}
    clean = stored(stages["secrets"](spark, distinct, sf001))
    assert clean.count() == distinct.count()
    assert "Zk83" not in clean.where("doc_id = -5").first().text
    ids = stages["token ids"](spark, stored(stages["target mix"](spark, clean, sf001)), sf001)
    assert ids.where(F.size("ids") > 0).count() == ids.count() > 0
