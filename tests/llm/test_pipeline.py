import random
import re

from pyspark.sql.functions import col

import corpus_pipeline
from rookery.llm.tables import read_table
from rookery.plans.checkpoints import materialize
from tests.llm.support import stored


def test_each_stage_handles_injected_cases_and_preserves_clean_documents(
    spark, corpus, tokenizer
):
    rng = random.Random(0)

    def make_clean_text() -> str:
        return " ".join(
            rng.choices(
                "the of and to in is that for it with as was on be".split(), k=300
            )
        )

    original = make_clean_text()
    benchmark_text = stored(corpus, "benchmark", "text")[0][0]
    # The insults and the email address are synthetic test data.
    injected_texts = {
        -7: original,
        -6: original,
        -5: f"{original} and so on",
        -4: "it is an idiot and a moron and a stupid worthless loser",
        -3: f"{make_clean_text()} {benchmark_text}",
        -2: f"{make_clean_text()} someone@example.org",
        -1: None,
    }
    rows = [
        (i, text, "en", None, text and len(text)) for i, text in injected_texts.items()
    ]
    docs_df = read_table(spark, corpus, "documents")
    expected_dtypes = docs_df.dtypes
    stage_outputs = []
    docs_df = docs_df.union(spark.createDataFrame(rows, docs_df.schema))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus))
        assert (
            docs_df.dtypes == expected_dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        stage_outputs.append(
            dict(docs_df.filter("doc_id < 0").select("doc_id", "text").collect())
        )
    assert set(injected_texts) - set(stage_outputs[0]) == {-4} and set(
        stage_outputs[0]
    ) - set(stage_outputs[1]) == {-6, -5}
    assert re.fullmatch(r"[a-z ]+…\W*", stage_outputs[2][-3])
    assert stage_outputs[3] == stage_outputs[2] | {
        -2: injected_texts[-2].replace("someone@example.org", "<EMAIL>")
    }
    assert stage_outputs[3][-7] == original and stage_outputs[3][-1] is None
    packed_df = corpus_pipeline.packing(spark, docs_df, corpus)
    assert packed_df.filter(col("piece") == 0).count() == docs_df.count() > 700


def test_empty_corpus_produces_no_chunks(spark, corpus, tmp_path, tokenizer):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, corpus, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
