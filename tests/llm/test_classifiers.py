"""Language and quality models: held-out accuracy and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kolam.llm import language, quality
from kolam.llm.language import identify_languages, learn_languages
from kolam.llm.quality import learn_quality, score_quality

HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"
ODD = [(-1, None), (-2, ""), (-3, "12 %% \n"), (-4, "это"), (-5, "The"), (-6, "the and of " * 5000)]


def test_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = learn_languages(docs.where(f"not ({HELD_OUT})"))
    got = identify_languages(docs.where(HELD_OUT).withColumn("score", F.lit("mine")), model)
    assert got.where("lang = lang_pred").count() >= 0.97 * got.count()
    odd = {r.doc_id: r for r in identify_languages(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()}
    assert [odd[i].lang_pred for i in (-1, -2, -3)] == ["und"] * 3 and odd[-4].lang_pred in model.languages
    assert odd[-5].lang_pred == odd[-6].lang_pred == "en" and all(0 <= r.score <= 1 for r in odd.values())
    nothing = identify_languages(docs, learn_languages(docs.where("false")))
    assert nothing.where("lang_pred <> 'und'").count() == 0
    assert identify_languages(docs.where("false"), model).count() == 0


def test_quality(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held_out = "crc32(cast(doc_id as string)) % 5 = 0"
    model = learn_quality(docs, labels.where(f"not ({held_out})"))
    got = score_quality(docs.where(held_out), model).join(labels, "doc_id").select("quality", "score").toPandas()
    good, bad = got.score[got.quality == 1].to_numpy(), got.score[got.quality == 0].to_numpy()
    area = np.mean([(good > b).mean() + (good == b).mean() / 2 for b in bad])
    print(area, (good >= 0.3).mean(), (bad < 0.3).mean(), len(good), len(bad))
    assert area >= 0.97 and (good >= 0.3).mean() >= 0.98 and (bad < 0.3).mean() >= 0.7
    odd = score_quality(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert all(0 <= r.score <= 1 for r in odd) and len(odd) == len(ODD)
    assert score_quality(docs.where("false"), learn_quality(docs, labels.where("false"))).count() == 0


@pytest.mark.parametrize("features", [quality.features, language.buckets])
def test_long_texts_are_cut_without_loss(features):
    random = np.random.default_rng(5)
    letters = np.array([*"abcDE é漢.,\n  "])
    texts = ["".join(random.choice(letters, n)) for n in (40_000, 0, 3, 9_000, 700)] + ["x" * 5000 + " " * 5000 + "yz", " " * 3000]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(t.encode()) for t in texts])])

    def counted(most):
        found = [np.column_stack([row, bucket]) for bucket, row in features(data, offsets, most)]
        return np.unique(np.concatenate(found), axis=0, return_counts=True)

    whole = counted(1 << 30)
    for most in (300, 4000):
        assert all((a == b).all() if a.shape == b.shape else False for a, b in zip(counted(most), whole, strict=True))
