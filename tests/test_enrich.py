"""Enrichment with stand-in models and with word lists, against written-out results."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import functions as F

from feedlens.operators import enrich as en


def _posts(spark, texts):
    rows = [("raw.x", 0, i, t, "feed") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "topic_name string, partition int, offset bigint, text string, source string")


def _capitals(text):
    """Stand-in entity model: a word's label is its ending after an underscore."""
    pairs = [w.split("_") for w in text.split() if "_" in w]
    return SimpleNamespace(ents=[SimpleNamespace(text=name, label_=label) for name, label in pairs])


def _length_model(text):
    """Stand-in sentiment model whose confidence tells how much text it was given."""
    return [{"label": "Mixed", "score": len(text) / 1000}]


def test_enrichment_adds_four_columns_and_keeps_the_rest(spark):
    texts = ["Quito_GPE rain Vela_PERSON river_LOC Vela_PERSON Norsk_ORG team_org", None, " \t\n", "", "\u00a0 plain"]
    rows = en.enrich_posts(_posts(spark, texts), en.ModelSentiment(lambda: _length_model), en.ModelEntities(lambda: _capitals))
    first, last = rows.orderBy("offset").collect()
    assert (first.offset, first.source, first.text) == (0, "feed", texts[0]) and last.offset == 4
    assert (first.sentiment, first.confidence, first.enriched) == ("mixed", round(len(texts[0]) / 1000, 4), True)
    assert [tuple(e) for e in first.entities] == [("Quito", "GPE"), ("Vela", "PERSON"), ("Vela", "PERSON"), ("Norsk", "ORG")]
    assert last.entities == []


def test_a_failing_row_affects_only_itself(spark):
    def model(text):
        if "boom" in text:
            raise ValueError("model failure")
        if "empty" in text:
            return []
        if "noscore" in text:
            return [{"label": "NEGATIVE"}]
        return [{"label": "POSITIVE", "score": 0.75}]

    sentiment = en.ModelSentiment(lambda: model, batch=False)
    tagger = en.ModelEntities(lambda: _capitals)
    rows = en.enrich_posts(_posts(spark, ["fine", "boom", "empty", "noscore", "fine too"]), sentiment, tagger).collect()
    got = {r["text"]: (r["sentiment"], r["confidence"]) for r in rows}
    assert got == {
        "fine": ("positive", 0.75),
        "boom": ("unknown", 0.0),
        "empty": ("unknown", 0.0),
        "noscore": ("negative", 0.0),
        "fine too": ("positive", 0.75),
    }


def test_models_see_512_code_points_but_posts_keep_all(spark):
    text = "\U0001F600" * 100 + "w" * 500
    row = en.enrich_posts(_posts(spark, [text]), en.ModelSentiment(lambda: _length_model), en.ModelEntities(lambda: _capitals)).first()
    assert row.text == text and row.confidence == 0.512


def test_a_model_is_loaded_once_per_process(spark, tmp_path):
    def load():
        import os

        with open(tmp_path / str(os.getpid()), "a") as log:
            log.write("x")
        return _length_model

    posts = _posts(spark, ["some text"] * 40).repartition(16)
    en.score_sentiment(posts, en.ModelSentiment(load)).collect()
    assert {p.read_text() for p in tmp_path.iterdir()} == {"x"}


def test_word_list_scorer_rules(spark):
    scorer = en.LexiconScorer(["good", "great"], ["bad"], ["crash"])
    posts = _posts(spark, ["Good good GREAT", "bad", "good bad", "no words", "great crash", "goodbad"])
    got = [tuple(r) for r in en.score_sentiment(posts, scorer).select("sentiment", "confidence").orderBy("offset").collect()]
    assert got == [
        ("positive", 0.75),
        ("negative", 0.6667),
        ("positive", 0.5),
        ("positive", 0.5),
        ("unknown", 0.0),
        ("positive", 0.5),
    ]


def test_gazetteer_matches_whole_words_exactly(spark):
    tagger = en.Gazetteer([("Eriner", "PERSON"), ("Thon", "LOC"), ("Acme", "org")])
    posts = _posts(spark, ["Eriner's friend ERINER met Eriner at Thon; Acme"])
    ents = en.extract_entities(posts, tagger).first()["entities"]
    assert [(e["text"], e["label"]) for e in ents] == [("Eriner", "PERSON"), ("Eriner", "PERSON"), ("Thon", "LOC"), ("Acme", "org")]
    kept = posts.select(en.entity_label_filter(F.array(*[F.struct(F.lit(e["text"]).alias("text"), F.lit(e["label"]).alias("label")) for e in ents])).alias("k")).first()["k"]
    assert [e["label"] for e in kept] == ["PERSON", "PERSON"]
