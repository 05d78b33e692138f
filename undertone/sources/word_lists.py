"""Default English stop words and sentiment lexicon, for studies that do not supply their own."""

import os
from pathlib import Path

import pyspark
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from undertone.columns import TOKEN_STOP_LIST, WORD_STOP_LIST

# English function words, including contractions and their tokenized fragments.
ENGLISH_STOP_WORDS = """
    a about above after again against ain all am an and any are aren aren't as at be because been
    before being below between both but by can couldn couldn't d did didn didn't do does doesn
    doesn't doing don don't down during each few for from further had hadn hadn't has hasn hasn't
    have haven haven't having he her here hers herself him himself his how i if in into is isn
    isn't it it's its itself just ll m ma me mightn mightn't more most mustn mustn't my myself
    needn needn't no nor not now o of off on once only or other our ours ourselves out over own re
    s same shan shan't she she's should should've shouldn shouldn't so some such t than that
    that'll the their theirs them themselves then there these they this those through to too under
    until up ve very was wasn wasn't we were weren weren't what when where which while who whom why
    will with won won't wouldn wouldn't y you you'd you'll you're you've your yours yourself
    yourselves
""".split()

# The AFINN sentiment lexicon (Nielsen, 2011), bundled with Spark. Scores range from -5 to 5.
AFINN_FILE = "data/streaming/AFINN-111.txt"
AFINN_SCALE = 5


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Build a ``stop_words`` table: ``ENGLISH_STOP_WORDS`` for raw words, MLlib's for tokens."""
    stop_lists = {
        WORD_STOP_LIST: ENGLISH_STOP_WORDS,
        TOKEN_STOP_LIST: StopWordsRemover.loadDefaultStopWords("english"),
    }
    rows = [(name, word) for name, words in stop_lists.items() for word in words]
    return spark.createDataFrame(rows, "list_name string, word string")


def english_lexicon(spark: SparkSession) -> DataFrame:
    """Build a ``lexicon`` table from the AFINN scores. It has no intensifiers."""
    spark_home = Path(os.environ.get("SPARK_HOME") or Path(pyspark.__file__).parent)
    lines = (spark_home / AFINN_FILE).read_text(encoding="utf-8").splitlines()
    scores = dict(line.split("\t") for line in lines if line)
    rows = [(word, int(score) / AFINN_SCALE, None) for word, score in scores.items()]
    return spark.createDataFrame(rows, "word string, polarity double, intensity double")
