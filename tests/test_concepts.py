"""The concepts of the wiki against numpy's decomposition of the written matrix."""

import numpy as np

from quarry.plans.outputs import RunOutputs
from quarry.plans.wiki import wiki_concepts_job


def test_vectors_decompose_the_written_matrix(spark, sf0001, tmp_path):
    out = RunOutputs(spark, "concepts", str(tmp_path / "run"))
    got = wiki_concepts_job(spark, sf0001, k=6, vocab_size=300, outputs=out).orderBy("concept", "rank").collect()
    weights = out.read("weights").toPandas()
    docs = out.read("document_weights").toPandas().pivot(index="offset", columns="concept", values="weight")
    terms = out.read("term_vectors").toPandas().pivot(index="term_id", columns="concept", values="weight").to_numpy()
    matrix = np.zeros((len(docs), len(terms)))
    matrix[docs.index.get_indexer(weights["offset"]), weights["term_id"]] = weights["weight"]
    u, s, _ = np.linalg.svd(matrix, full_matrices=False)
    values = [r.singular_value for r in got if r["rank"] == 1]
    np.testing.assert_allclose(values, s[:6], rtol=1e-8)
    np.testing.assert_allclose(matrix @ terms, docs.to_numpy() * values, atol=1e-7 * s[0])
    np.testing.assert_allclose(terms.T @ terms, np.eye(6), atol=1e-8)
    assert [(r.concept, r["rank"]) for r in got] == [(c, n) for c in range(1, 7) for n in range(1, 11)]
    for c in range(6):
        listed = [r.weight for r in got if r.concept == c + 1]
        np.testing.assert_allclose(np.abs(listed), np.sort(np.abs(terms[:, c]))[::-1][:10])
        assert listed[0] > 0


def test_a_corpus_without_distinctive_terms_has_no_concepts(spark, sf0001, tmp_path):
    """One made-up page: every term is in all documents and weighs nothing."""
    for name in ("stop_words", "lemma_forms"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    xml = "<page><title>a</title><ns>0</ns><id>1</id><revision><text>zebra giraffe zebra</text></revision></page>"
    spark.createDataFrame([(0, xml)], "offset long, xml string").write.parquet(str(tmp_path / "page_xml.parquet"))
    assert wiki_concepts_job(spark, str(tmp_path), outputs=RunOutputs(spark, "c", str(tmp_path / "run"))).collect() == []
