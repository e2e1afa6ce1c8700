from humeur.llm import licences


def test_a_notice_is_found_without_its_rarest_word(spark):
    """Texts made up for the test, in which "released" is rarer than "mit"."""
    texts = ["Licensed under the MIT License"] + ["mit"] * 20 + ["released"] * 2 + ["under the license"] * 40 + ["other"] * 600
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = licences.scan(docs).where("doc_id = 0").first()
    assert found.labels == "mit" and licences.LEAST_SHARE <= found.score < 1
