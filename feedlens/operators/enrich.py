"""Enrichment: sentiment label and confidence plus named entities for every non-blank post.

Models see the first 512 code points of a post; the post keeps its full text. The blank test
runs before any model, so empty posts never reach one.

Two kinds of model plug in:

* word-list models (``LexiconScorer``, ``Gazetteer``) built from tables. Each list becomes a hashed
  set inside a column expression, so the cost of a post does not grow with the list, and tables and
  streams run the same plan: no shuffle, no state and no Python.
* Python models (``ModelSentiment``, ``ModelEntities``) loaded once per Python worker and run
  on Arrow batches in an iterator pandas UDF. A failing sentiment call on a batch is retried
  row by row so only the bad row becomes 'unknown'.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.prediction import normalize_prediction
from feedlens.functions.text import has_content, model_input_text
from feedlens.schemas import ENTITIES

# Entity labels the enriched posts keep, compared case-sensitively.
KEPT_ENTITY_LABELS = ("PERSON", "ORG", "GPE")

TOKEN_PATTERN = "[a-z]+"
NAME_PATTERN = "[A-Za-z]+"
MODEL_TEXT = "_model_text"


def _tokens(model_text: Column) -> Column:
    """Distinct maximal runs of a-z in the lower-cased text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(model_text), F.lit(TOKEN_PATTERN), 0))


def _names(model_text: Column) -> Column:
    """Maximal runs of A-Z and a-z, in text order, repeats kept."""
    return F.regexp_extract_all(model_text, F.lit(NAME_PATTERN), 0)


def _prediction_from_counts(p: Column, n: Column, fault: Column) -> list[Column]:
    label = F.when(p >= n, F.lit("POSITIVE")).otherwise(F.lit("NEGATIVE"))
    score = (F.greatest(p, n) + 1).cast("double") / (p + n + 2).cast("double")
    return [label.alias("_label"), score.alias("_score"), (~fault).alias("_has")]


class LexiconScorer:
    """Word-list sentiment: p distinct positive tokens, n distinct negative tokens.

    Label POSITIVE when p >= n, else NEGATIVE; score (max(p, n) + 1) / (p + n + 2). A fault
    token makes the prediction fail for that row only.
    """

    def __init__(self, positive: Sequence[str], negative: Sequence[str], fault: Sequence[str] = ()):
        self.positive = sorted(set(positive))
        self.negative = sorted(set(negative))
        self.fault = sorted(set(fault))

    @staticmethod
    def from_table(lexicon: DataFrame) -> "LexiconScorer":
        """A scorer over ``lexicon`` (term, polarity), a word list that each executor can hold."""
        by = {"positive": [], "negative": [], "fault": []}
        for r in lexicon.select("term", "polarity").collect():
            if r["polarity"] in by and r["term"] is not None:
                by[r["polarity"]].append(r["term"])
        return LexiconScorer(by["positive"], by["negative"], by["fault"])

    def predict(self, df: DataFrame) -> DataFrame:
        tokens = F.col("_tokens")
        p, n = (F.size(F.filter(tokens, lambda t: t.isin(terms))) for terms in (self.positive, self.negative))
        fault = F.exists(tokens, lambda t: t.isin(self.fault))
        found = df.withColumn("_tokens", _tokens(F.col(MODEL_TEXT)))
        return found.select(*df.columns, *_prediction_from_counts(p, n, F.coalesce(fault, F.lit(False))))


class Gazetteer:
    """Exact-match entity list: every maximal run of A-Z/a-z equal to a phrase is a mention."""

    def __init__(self, entries: Sequence[tuple[str, str]]):
        self.phrases: dict[str, list[str]] = {}
        for phrase, label in sorted(dict(entries).items()):
            self.phrases.setdefault(label, []).append(phrase)

    @staticmethod
    def from_table(gazetteer: DataFrame) -> "Gazetteer":
        return Gazetteer([(r["phrase"], r["label"]) for r in gazetteer.select("phrase", "label").collect()])

    def mentions(self, df: DataFrame) -> DataFrame:
        def label(word: Column) -> Column:
            found = F.lit(None).cast("string")
            for name, phrases in self.phrases.items():
                found = F.when(word.isin(phrases), F.lit(name)).otherwise(found)
            return found

        found = F.transform(_names(F.col(MODEL_TEXT)), lambda w: F.struct(w.alias("text"), label(w).alias("label")))
        return df.withColumn("_entities", F.filter(found, lambda e: e["label"].isNotNull()).cast(ENTITIES))


# ------------------------------------------------------------------ Python models

PREDICTION = T.StructType(
    [T.StructField("label", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("ok", T.BooleanType())]
)


def _first_prediction(result) -> tuple[str | None, float | None, bool]:
    """Top label and score of one model result; (None, None, False) when it has none."""
    top = result[0]
    label = top["label"]
    score = top.get("score") if hasattr(top, "get") else None
    return label, (None if score is None else float(score)), label is not None


_loaded: dict[str, Callable] = {}


def _model(name: str, load: Callable[[], Callable]) -> Callable:
    """The model called ``name``, loaded on its first use in this process."""
    if name not in _loaded:
        _loaded[name] = load()
    return _loaded[name]


class ModelSentiment:
    """A Python sentiment model: ``load()`` returns ``predict(text) -> [{label, score}, ...]``.

    The loader runs once per Python worker process. Batches go to ``predict_batch`` when the
    model offers one (a list of texts in, a list of results out); any failure of a batch call
    is retried row by row, so a bad row costs only itself.
    """

    def __init__(self, load: Callable[[], Callable], batch: bool = False):
        self.load = load
        self.name = uuid.uuid4().hex
        self.batch = batch

    def predict(self, df: DataFrame) -> DataFrame:
        name, load, batch = self.name, self.load, self.batch

        @F.pandas_udf(PREDICTION)
        def run(texts_iter: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            model = _model(name, load)
            for texts in texts_iter:
                values = texts.tolist()
                results = None
                if batch:
                    try:
                        results = [_first_prediction([r]) for r in model(values)]
                        if len(results) != len(values):
                            results = None
                    except Exception:
                        results = None
                if results is None:
                    results = []
                    for t in values:
                        try:
                            results.append(_first_prediction(model(t)))
                        except Exception:
                            results.append((None, None, False))
                yield pd.DataFrame(results, columns=["label", "score", "ok"])

        pred = run.asNondeterministic()(F.col(MODEL_TEXT))
        tmp = df.withColumn("_pred", pred)
        return tmp.select(
            *df.columns,
            F.col("_pred.label").alias("_label"),
            F.col("_pred.score").alias("_score"),
            F.col("_pred.ok").alias("_has"),
        )


class ModelEntities:
    """A Python entity model: ``load()`` returns ``nlp(text)`` whose ``.ents`` have text, label_.

    A result without ``ents`` gives no mentions. Model errors stop the job.
    """

    def __init__(self, load: Callable[[], Callable]):
        self.load = load
        self.name = uuid.uuid4().hex

    def mentions(self, df: DataFrame) -> DataFrame:
        name, load = self.name, self.load

        @F.pandas_udf(ENTITIES)
        def run(texts_iter: Iterator[pd.Series]) -> Iterator[pd.Series]:
            nlp = _model(name, load)
            for texts in texts_iter:
                out = []
                for t in texts.tolist():
                    doc = nlp(t)
                    out.append([{"text": e.text, "label": e.label_} for e in getattr(doc, "ents", [])])
                yield pd.Series(out)

        return df.withColumn("_entities", run.asNondeterministic()(F.col(MODEL_TEXT)))


def load_pretrained_sentiment() -> Callable:
    """The default English two-class sentiment model (DistilBERT fine-tuned on SST-2)."""
    from transformers import pipeline

    return pipeline("sentiment-analysis", model="distilbert-base-uncased-finetuned-sst-2-english")


def load_pretrained_entities() -> Callable:
    """The default small English entity model."""
    import spacy

    return spacy.load("en_core_web_sm")


# ------------------------------------------------------------------ transforms

def entity_label_filter(entities: Column, labels: Sequence[str] = KEPT_ENTITY_LABELS) -> Column:
    """Mentions whose label is one of ``labels`` exactly, order and repeats kept; never null."""
    kept = F.filter(entities, lambda e: e["label"].isin(list(labels)))
    return F.coalesce(kept, F.array().cast(ENTITIES))


def non_blank(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Posts whose first 512 code points hold a non-white-space character."""
    return posts.filter(has_content(F.col(text_col)))


def with_model_text(posts: DataFrame, text_col: str = "text") -> DataFrame:
    return posts.withColumn(MODEL_TEXT, model_input_text(F.col(text_col)))


def score_sentiment(posts: DataFrame, scorer) -> DataFrame:
    """Add sentiment and confidence to non-blank ``posts`` (blank ones must be filtered first)."""
    pred = scorer.predict(with_model_text(posts))
    sentiment, confidence = normalize_prediction(F.col("_label"), F.col("_score"), F.col("_has"))
    return pred.withColumns({"sentiment": sentiment, "confidence": confidence}).drop(
        "_label", "_score", "_has", MODEL_TEXT
    )


def extract_entities(posts: DataFrame, tagger) -> DataFrame:
    """Add ``entities``: every mention the tagger finds, all labels, in text order."""
    out = tagger.mentions(with_model_text(posts))
    return out.withColumn("entities", F.coalesce(F.col("_entities"), F.array().cast(ENTITIES))).drop(
        "_entities", MODEL_TEXT
    )


def enrich_posts(posts: DataFrame, scorer, tagger) -> DataFrame:
    """Blank filter, then sentiment, entities (PERSON/ORG/GPE) and ``enriched`` = true.

    Every input column is kept unchanged, the full text included; earlier values of the four
    enrichment columns are overwritten.
    """
    base = with_model_text(non_blank(posts))
    cols = list(posts.columns)
    pred = scorer.predict(base)
    ents = tagger.mentions(pred)
    sentiment, confidence = normalize_prediction(F.col("_label"), F.col("_score"), F.col("_has"))
    out = ents.withColumns(
        {
            "sentiment": sentiment,
            "confidence": confidence,
            "entities": entity_label_filter(F.col("_entities")),
            "enriched": F.lit(True),
        }
    )
    for c in ("sentiment", "confidence", "entities", "enriched"):
        if c not in cols:
            cols.append(c)
    return out.select(*cols)


def relabel_posts(posts: DataFrame, scorer, tagger) -> DataFrame:
    """Enriched ``posts`` judged anew, all other fields as they were.

    Adds ``old_sentiment``, ``old_confidence`` and ``relabelled``. Posts with blank text, which no model
    sees, keep their labels and are not ``relabelled``.
    """
    old = {"old_sentiment": F.col("sentiment"), "old_confidence": F.col("confidence"), "_enriched": F.col("enriched")}
    kept = posts.withColumns(old)
    judged = enrich_posts(kept, scorer, tagger).withColumns({"enriched": F.col("_enriched"), "relabelled": F.lit(True)})
    blank = kept.where(~has_content(F.col("text"))).withColumn("relabelled", F.lit(False))
    return judged.unionByName(blank).drop("_enriched")
