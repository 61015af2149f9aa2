"""Learning a turn's intent from what the customer said.

A Spark ML pipeline (tokenizer, hashed term frequencies, IDF, multinomial
naive Bayes) is trained on turns that carry both an utterance and an intent,
then fills turns whose intent is blank.  Training and scoring are
distributed; the hashed feature space keeps the model size fixed whatever
the vocabulary.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolens.operators.turns import session_turns
from convolens.sources.logs import conform_turns

NUM_FEATURES = 1 << 16
# Words are runs of letters or digits in any script.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def utterance_turns(logs: DataFrame) -> DataFrame:
    """Turns with a non-blank utterance: entry_id, run_date, sessionid, utterance, intent (raw)."""
    t = session_turns(conform_turns(logs), per_day=True)
    spoken = F.col("inputTranscript").isNotNull() & (F.trim("inputTranscript") != "")
    return t.where(spoken).select(
        "entry_id", "run_date", "sessionid", F.lower("inputTranscript").alias("utterance"), "intent_name"
    )


def _has_intent() -> F.Column:
    return F.col("intent_name").isNotNull() & (F.col("intent_name") != "")


def intent_pipeline(smoothing: float = 1.0) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="intent_name", outputCol="label", handleInvalid="keep"),
            RegexTokenizer(inputCol="utterance", outputCol="tokens", pattern=TOKEN_PATTERN, gaps=False),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
            IDF(inputCol="tf", outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
        ]
    )


def train_intent_model(labelled: DataFrame) -> PipelineModel:
    """Fits the pipeline on (utterance, intent_name) rows with a non-blank intent."""
    return intent_pipeline().fit(labelled.where(_has_intent()))


def predict_intents(model: PipelineModel, turns: DataFrame) -> DataFrame:
    """Adds predicted_intent and its probability to (utterance) rows."""
    labels = model.stages[0].labels
    scored = model.transform(turns.withColumn("intent_name", F.coalesce("intent_name", F.lit(""))))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_intent", labels=labels)
    named = to_name.transform(scored)
    return named.withColumn("probability", F.array_max(vector_to_array(F.col("probability"))))


def holdout_accuracy(logs: DataFrame, holdout_percent: int = 20) -> float:
    """Accuracy on turns held out by a hash of their entry_id."""
    t = utterance_turns(logs).where(_has_intent())
    bucket = F.pmod(F.xxhash64("entry_id"), F.lit(100))
    model = train_intent_model(t.where(bucket >= holdout_percent))
    test = predict_intents(model, t.where(bucket < holdout_percent))
    row = test.agg(F.avg((F.col("predicted_intent") == F.col("intent_name")).cast("double")).alias("a")).first()
    return float(row.a or 0.0)


def intent_from_utterance(logs: DataFrame) -> DataFrame:
    """Turns whose intent is blank, with the intent predicted from their utterance."""
    t = utterance_turns(logs)
    model = train_intent_model(t)
    blank = t.where(~_has_intent())
    return predict_intents(model, blank).select(
        "entry_id", "run_date", "sessionid", "utterance", "predicted_intent", "probability"
    )
