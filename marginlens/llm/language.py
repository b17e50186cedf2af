"""Language identification by known words first, then by ever shorter character n-grams.

Every language has relative frequencies of its common words and of character
n-grams. A word that is known counts with its log frequency in each language. An
unseen word is judged by its longest n-grams that are known at all.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marginlens.llm.corpus import add_columns, stored
from marginlens.llm.words import words_of

#: Documents per language from which frequencies are counted.
TRAINING_DOCS = 1500
#: Words and n-grams kept per language and length, the most frequent first.
MOST_WORDS = 20_000
MOST_GRAMS = 5_000
#: Lengths of n-grams, in the order in which they are tried.
GRAMS = (4, 3, 2, 1)
#: Log frequency, in a language, of what was seen in others only, below the rarest there.
UNSEEN = 2.0

#: The answer where there is nothing to judge.
UNKNOWN = "und"


#: A word, in training and in scoring: a letter and the letters and marks after it.
WORD = r"\p{L}[\p{L}\p{M}]*"
LETTERS = regex.compile(WORD)


def words_in(text: Column) -> Column:
    """The words of a text, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"({WORD})"))


@dataclass
class LanguageModel:
    """Log frequencies by language: of words under length 0, of n-grams under their length."""

    languages: list[str]
    tables: dict[int, dict[str, np.ndarray]] = field(default_factory=dict)

    def rows(self, words: list[str]) -> np.ndarray:
        """For each word between blanks the log frequencies of its parts in every language, added up, and their number."""
        made = np.zeros((len(words), len(self.languages) + 1))
        known = self.tables[0]
        for i, word in enumerate(words):
            for plain in LETTERS.findall(word.lower()):
                found = known.get(plain)
                made[i, :-1] += self.backoff(plain) if found is None else found
                made[i, -1] += 1
        return made

    def backoff(self, word: str) -> np.ndarray | float:
        """The mean log frequency of a word's known n-grams of the longest length that has any."""
        marked = f" {word} "
        for n in GRAMS:
            table = self.tables[n]
            found = [f for i in range(len(marked) - n + 1) if (f := table.get(marked[i : i + n])) is not None]
            if found:
                return sum(found) / len(found)
        return 0.0

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text, and its probability if an average word is taken as the evidence."""
        words = words_of(texts)
        totals = words.totals(words.rows(self.rows)[words.at])
        counts = totals[:, -1]
        if not self.languages:
            return [UNKNOWN] * len(counts), np.zeros(len(counts))
        means = totals[:, :-1] / np.maximum(1, counts)[:, None]
        odds = np.exp(means - means.max(axis=1, keepdims=True))
        best = means.argmax(axis=1)
        names = [self.languages[b] if n else UNKNOWN for b, n in zip(best, counts)]
        return names, np.where(counts > 0, 1 / odds.sum(axis=1), 0.0)


def train_language(
    docs: DataFrame, sample: int = TRAINING_DOCS, most_words: int | None = MOST_WORDS, most_grams: int | None = MOST_GRAMS
) -> LanguageModel:
    """Count words and n-grams in ``docs`` (doc_id, text, lang).

    At most ``sample`` documents per language are read, in an order fixed by a hash
    of the id; Spark counts them, and the most frequent entries go into the model (all
    of them where a limit is None).
    Rows without text or language are left out. Without any rows, the model answers
    ``und`` to every text.
    """
    place = F.xxhash64("doc_id")
    first = Window.partitionBy("lang").orderBy(place, "doc_id")
    usable = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    # Only documents whose hash is small enough for about twice the sample are put in order, on narrow rows;
    # their ids, a bounded number per language, then select the texts.
    sizes = usable.groupBy("lang").agg(F.count("*").alias("_size"))
    share = F.least(F.lit(1.0), (2 * sample + 100) / F.col("_size"))
    early = usable.select("doc_id", "lang").join(sizes, "lang").where(place.cast("double") / 2.0**64 + 0.5 <= share)
    chosen = early.withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= sample)
    sampled = usable.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id")
    words = stored(
        sampled.select("lang", F.explode(words_in(F.col("text"))).alias("entry"))
        .groupBy("lang", "entry").count(),
        "language_words",
    )
    marked = F.concat(F.lit(" "), "entry", F.lit(" "))

    def grams(n: int) -> DataFrame:
        places = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(marked) - n + 1))
        entries = F.explode(F.transform(places, lambda i: F.substring(marked, i, n)))
        return words.select("lang", F.lit(n).alias("size"), "count", entries.alias("entry")).where(F.length("entry") == n)

    counted = words.select("lang", F.lit(0).alias("size"), "count", "entry")
    for n in GRAMS:
        counted = counted.unionByName(grams(n))
    counted = counted.groupBy("lang", "size", "entry").agg(F.sum("count").alias("count"))
    group = Window.partitionBy("lang", "size")
    limit = F.when(F.col("size") == 0, most_words or 2**31 - 1).otherwise(most_grams or 2**31 - 1)
    top = (
        counted.withColumn("total", F.sum("count").over(group))
        .withColumn("place", F.row_number().over(group.orderBy(F.desc("count"), "entry")))
        .where(F.col("place") <= limit)
        .select("lang", "size", "entry", F.log(F.col("count") / F.col("total")).alias("weight"))
    )
    rows = top.collect()
    model = LanguageModel(sorted({r["lang"] for r in rows}), {n: {} for n in (0, *GRAMS)})
    number = {lang: i for i, lang in enumerate(model.languages)}
    lowest = {}
    for r in rows:
        lowest[r["size"], r["lang"]] = min(lowest.get((r["size"], r["lang"]), 0.0), r["weight"])
    for r in rows:
        table = model.tables[r["size"]]
        if r["entry"] not in table:
            table[r["entry"]] = np.array([lowest.get((r["size"], lang), 0.0) - UNSEEN for lang in model.languages])
        table[r["entry"]][number[r["lang"]]] = r["weight"]
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1) of the whole text.

    A text that is null or has no letter gets ``und`` and 0. Ties go to the language
    first in alphabetical order. Repeated rows are each judged; columns with the
    names of added ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def compute(texts: pa.Array) -> dict[str, list]:
            names, scores = shared.value.predict(texts)
            return {"lang_pred": names, "lang_score": scores}

        return compute

    return add_columns(docs, "text", "lang_pred string, lang_score double", start)
