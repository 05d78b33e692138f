"""Keys and labels that the tables of the library share."""

POST_KEY = ["corpus", "doc_id"]
TEXT_KEY = ["corpus", "clean_text"]
TERM_KEY = ["corpus", "term"]
MODEL_KEY = ["corpus", "k"]
TOPIC_KEY = ["corpus", "k", "topic"]

SENTIMENTS = ("negative", "neutral", "positive")

# Names of the two lists of stop words: one filters raw words, the other tokens.
WORD_STOP_LIST = "first"
TOKEN_STOP_LIST = "second"

# Names of the two feature sets: TF-IDF alone, and TF-IDF followed by the topic mixture.
TFIDF = "tfidf"
TOPICS = "topics"


def quoted(name: str) -> str:
    """A column name from outside, protected against being read as a path into a struct."""
    return "`" + name.replace("`", "``") + "`"
