"""Groups spelling variants: words that differ by one letter, led by the common form.

Two words one letter apart share at least one of any two disjoint bigrams.  So
each word gets two disjoint *pivots*, the rarest that it has.  They are looked
up among the rarest bigrams of other words, in the few places and word lengths
that one edit allows, beside the letters that it spares at both ends.  Each match
is verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltrace.llm.components import stored

MIN_LETTERS, MIN_COUNT = 7, 2
DOMINANCE = 10  # how many times as common as a variant its form is
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_GRAMS = 3  # bigrams that one edit can destroy, and one more


def long_words(text: Column) -> Column:
    """The text's runs of at least 7 Latin letters, with only A to Z put in lower case; NULL has none."""
    runs = F.regexp_extract_all(text, F.lit(rf"[A-Za-zÀ-ÿ]{{{MIN_LETTERS},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, UPPER, LOWER))


def count_words(words: DataFrame) -> DataFrame:
    """The distinct long words that occur at least twice, with their number n; ``words`` has a row per occurrence."""
    long = words.where(F.char_length("word") >= MIN_LETTERS)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT)


def pivots(grams: Column) -> Column:
    """The two disjoint bigrams of least total frequency, from an array of (held, gram, at).

    One pass in order of place: the cheapest pair that ends at a bigram takes
    the cheapest earlier one that does not overlap it.
    """
    gram = "struct<held:bigint,gram:int,at:int>"
    none = F.lit(None)
    start = F.struct(
        none.cast(gram).alias("far"), none.cast(gram).alias("last"), none.cast(f"struct<cost:bigint,a:{gram},b:{gram}>").alias("pair")
    )

    def step(state: Column, this: Column) -> Column:
        cheapest = F.least(state["far"], state["last"])
        apart = F.when(state["last"]["at"] <= this["at"] - 2, cheapest).otherwise(state["far"])
        pair = F.when(apart.isNotNull(), F.struct((apart["held"] + this["held"]).alias("cost"), apart.alias("a"), this.alias("b")))
        return F.struct(cheapest.alias("far"), this.alias("last"), F.least(state["pair"], pair).alias("pair"))

    in_place = F.array_sort(grams, lambda x, y: x["at"] - y["at"])
    return F.aggregate(in_place, start, step, lambda state: F.array(state["pair"]["a"], state["pair"]["b"]))


def split_of(at: Column, letters: Column) -> Column:
    """Number of the split in ``spared`` that an edit after ``at`` letters leaves as it is."""
    return F.when(at <= 0, 0).when(at < F.floor(letters / 2), 1).when(at < letters - 1, 2).otherwise(3)


def spared(split: Column, letters: Column) -> Column:
    """Letters at both ends of a word that one edit can leave as they are, beside a partner of so many letters.

    The equal letters at the start and at the end are all but one of the
    partner's, so one of four splits of them holds whatever the edit.
    """
    half = F.floor(letters / 2)
    front = F.when(split == 0, 0).when(split == 1, 1).when(split == 2, half).otherwise(letters - 1)
    back = F.when(split == 0, letters - 1).when(split == 1, letters - half).when(split == 2, 1).otherwise(0)
    return F.concat(F.substring("word", F.lit(1), front.cast("int")), F.lit("*"), F.right("word", back.cast("int")))


def lookups() -> Column:
    """Where partners of a word with pivots a and b hold one of them, for each kind of edit.

    Pivot b finds all partners but those whose edit breaks it, and pivot a
    finds these.  ``first`` and ``last`` bound the letters before the edit.
    """
    a, b, letters = F.col("pivots")[0], F.col("pivots")[1], F.col("letters")
    start, behind = b["at"], b["at"] + 2
    kinds = [  # pivot, shift of its place, change of the length, letters before the edit
        (b, 0, 0, F.lit(0), start - 1),
        (b, 0, 0, behind, letters - 1),
        (b, 0, -1, behind, letters - 1),
        (b, 0, 1, behind, letters),
        (b, -1, -1, F.lit(0), start - 1),
        (b, 1, 1, F.lit(0), start),
        (a, 0, 0, start, start + 1),
        (a, 0, -1, start, start + 1),
        (a, 0, 1, start + 1, start + 1),
    ]
    rows = [
        F.struct(
            pivot["gram"].alias("gram"), (pivot["at"] + shift).alias("at"), (letters + change).alias("letters"), first.alias("first"), last.alias("last")
        )
        for pivot, shift, change, first, last in kinds
    ]
    return F.filter(F.array(*rows), lambda row: row["first"] <= row["last"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, as (word, n, near, near_n), both ways."""
    places = F.sequence(F.lit(0), F.char_length("word") - 2)
    grams = vocabulary.select("word", "n", F.explode(places).alias("at")).withColumn("pair", F.substring("word", F.col("at") + 1, F.lit(2)))
    # Bigrams are numbered from the rarest on.  There are few, as words hold Latin letters only.
    held = grams.groupBy("pair").agg(F.count("*").alias("held")).withColumn("gram", F.row_number().over(Window.orderBy("held", "pair")))
    ordered = grams.join(held, "pair").groupBy("word", "n").agg(F.array_sort(F.collect_list(F.struct("gram", "held", "at"))).alias("grams"))
    ordered = ordered.withColumn("last", F.col("grams")[PREFIX_GRAMS - 1]["gram"])
    # A bigram equal to the last one of the prefix counts wherever it is in the word.
    prefix = F.transform(F.filter("grams", lambda g: g["gram"] <= F.col("last")), lambda g: F.struct(g["held"], g["gram"], g["at"]))
    words = ordered.select("word", "n", F.col("last").alias("end"), F.char_length("word").alias("letters"), prefix.alias("prefix"))

    # Of two near words, a pivot of the one whose prefix ends first lies in the prefix of the other.
    # Place, length and spared letters become one number; words that share it by chance fail the last check.
    place = F.xxhash64("gram", "at", "letters", spared(F.col("split"), F.col("letters"))).alias("place")
    looked_up = words.withColumn("pivots", pivots(F.col("prefix"))).select("word", "n", "end", F.explode(lookups()).alias("found")).select("word", "n", "end", "found.*")
    splits = F.sequence(split_of(F.col("first"), F.col("letters")), split_of(F.col("last"), F.col("letters")))
    looked_up = looked_up.select("*", F.explode(splits).alias("split")).select(place, "word", "n", "end")
    indexed = words.select("*", F.explode("prefix").alias("entry")).select("*", "entry.gram", "entry.at", F.explode(F.sequence(F.lit(0), F.lit(3))).alias("split"))
    indexed = indexed.select(place, F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("end").alias("near_end"))
    # Spark would guess the size of either side from the words, before they multiply, and might send it to every task.
    met = looked_up.join(indexed.hint("merge"), "place").where("end <= near_end")
    near = F.struct("word", "n", "near", "near_n")
    other_way = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = met.where(F.levenshtein("word", "near", 1) == 1).select(F.explode(F.array(near, other_way)).alias("pair"))
    return pairs.select("pair.*").distinct()


def spelling_forms(words: DataFrame) -> DataFrame:
    """Common form of each long word, as (word, n, n_near, form, form_n, root).

    ``words`` has a column word with one row per occurrence; NULL and words of
    fewer than 7 letters don't count, nor do words that occur once.  A word's
    form is its most frequent near word (of equal ones the first in code point
    order), if that is at least 10 times as common, else NULL.  ``root`` follows
    the forms to the last one.  Other columns are not read.
    """
    vocabulary = stored(count_words(words))
    best = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    judged = vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(-F.col("best.less") >= DOMINANCE * F.col("n"), F.col("best")).alias("best")
    )
    judged = stored(judged.select("word", "n", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")))
    return judged.join(last_forms(judged.where("form IS NOT NULL")), "word", "left").withColumn("root", F.coalesce("root", "word"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow (word, form) to the last form, as (word, root); each round doubles the steps taken.

    Frequencies rise along the way, so that it ends, after a few rounds.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached
