"""Personal data in texts: strict patterns, and boosted trees over further candidates.

Four strict patterns with their checks give the *base* spans: e-mail and IP addresses, card
and phone numbers.  Wider patterns then propose candidates, overlapping ones included: any
longer number and any long string that mixes letters and digits, such as an access key.
Gradient-boosted trees rate each candidate by its format and by the words around it.  They
learn from the whole corpus, where numbers that pass or fail the strict checks serve as
labels, and from a few written examples.  A candidate is added if it reaches the threshold
at which, among labelled candidates kept apart, the wanted share is personal data.
All steps are DataFrame functions and Spark's own machine learning.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitboss.session import fresh_dir
from pitboss.sinks import materialize

# A match can only begin where a run of its first characters begins, or where the last match
# ended; saying so keeps the search linear in very long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"(?<![0-9])[0-9(](?:[\x20().-]{0,2}+[0-9]){6,}+"
KEY = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+"
BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"

KINDS = ["email", "ip", "card", "phone"]
SPAN = "struct<start:int,rank:int,end:int,kind:string>"
CUES = {
    "secret_cue": r"(?:token|secret|key|passw(?:or)?d|credential|auth)\W*$",
    "number_cue": r"(?:phone|tel|call|mobile|fax|card|account|iban|ssn|passport)\W*(?:no|nr|number)?\W*$",
}
FEATURES = ["length", "digits", "share_of_digits", "groups", "switches", "brackets", "hexadecimal", "quoted", *CUES]

# Made-up examples: text before the candidate, the candidate, whether it is personal data.
EXAMPLES = [
    ('token = "', "9c1185a5c5e9fc54612808977ee8f548b2258d31", 1),
    ('api_key: "', "5f2b8e61d04c97a3be10cf4478d2a6e9", 1),
    ("password is ", "hT7-kk29_pQ44zzL0a1", 1),
    ("secret=", "a8f5f167f44f4964e6c998dee827110c", 1),
    ("call me at ", "(202) 555 0143", 1),
    ("phone: ", "202-555-0178", 1),
    ("account number ", "4000 1234 5678 9010 12", 1),
    ("see figure ", "figure-12-of-the-second-part", 0),
    ("published as ", "chapter-3-revised-edition", 0),
    ("a total of ", "1200000000", 0),
    ("between ", "1914-1918 1939", 0),
    ("row ", "000000000017", 0),
]

# A written example weighs as much as one in this many labelled candidates, but at least as one.
CANDIDATES_PER_EXAMPLE = 50_000


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap: array of ``start``, ``end`` (code points), ``value``.

    Java's split gives what stands between the matches; the lengths of both give the places.
    """
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(F.char_length(gap).alias("gap"), F.coalesce(F.char_length(value), F.lit(0)).alias("size"), value.alias("value")),
    )
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(found: Column, piece: Column) -> Column:
        start = found["at"] + piece["gap"]
        end = start + piece["size"]
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(piece["value"].isNull(), found["spans"]).otherwise(F.array_append(found["spans"], span)).alias("spans"))

    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda found: found["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(none)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Every second digit from the right counts twice (less 9 above 9); the sum ends in 0."""
    digits = F.filter(F.split(F.reverse(digits_of(value)), ""), lambda d: d != "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d > "4", 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


CHECKS = {
    "email": (EMAIL, lambda v: F.lit(True)),
    "ip": (IP, lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
    "card": (CARD, lambda v: F.length(digits_of(v)).between(12, 19) & passes_luhn(v)),
    "phone": (PHONE, lambda v: F.length(digits_of(v)).between(9, 15)),
}


def _base_spans(text: Column) -> Column:
    """The strict patterns' matches that pass their checks, by start, then in the order of ``KINDS``."""

    def of(kind: str) -> Column:
        pattern, check = CHECKS[kind]
        good = F.filter(find_spans(text, pattern), lambda s: check(s["value"]))
        rank = F.lit(KINDS.index(kind)).alias("rank")
        return F.transform(good, lambda s: F.struct(s["start"], rank, s["end"], F.lit(kind).alias("kind")))

    return F.array_sort(F.concat(*map(of, KINDS))).cast(f"array<{SPAN}>")


def _candidates(text: Column) -> Column:
    """What the wide patterns propose, with the text just before and after it."""

    def of(kind: str, pattern: str) -> Column:
        return F.transform(
            find_spans(text, pattern),
            lambda s: F.struct(
                s["start"], s["end"], F.lit(kind).alias("kind"), s["value"],
                F.substring(text, F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24))).alias("before"),
            ),
        )

    return F.concat(of("number", NUMBER), of("key", KEY))


def _features(candidates: DataFrame) -> DataFrame:
    """Adds the ``FEATURES`` of ``value`` and ``before``.  The plus sign that the strict phone
    pattern needs is in none of them, so that numbers written without it are rated alike."""
    value, before = F.col("value"), F.lower("before")
    digits = F.length(digits_of(value))
    return candidates.withColumns(
        {
            "length": F.length(value),
            "digits": digits,
            "share_of_digits": digits / F.length(value),
            "groups": F.regexp_count(value, F.lit("[0-9]+")),
            "switches": F.regexp_count(value, F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")),
            "brackets": F.regexp_count(value, F.lit("[()]")),
            "hexadecimal": value.rlike("^[0-9a-fA-F]+$").cast("int"),
            "quoted": before.rlike("[\"'=]$").cast("int"),
            **{name: before.rlike(cue).cast("int") for name, cue in CUES.items()},
        }
    )


def labelled_formats(candidates: DataFrame) -> DataFrame:
    """Every labelled candidate, as the number ``n`` of those with equal ``FEATURES`` and ``label``.

    A fifth of them, picked by hash, is counted ``apart``, for setting the threshold.
    """
    apart = F.pmod(F.xxhash64("doc_id", "start", "end"), F.lit(5)) == 0
    return _features(candidates.where("label IS NOT NULL").withColumn("apart", apart)).groupBy(*FEATURES, "label", "apart").agg(F.count("*").alias("n"))


def _choose(candidates: DataFrame, precision: float) -> DataFrame:
    """The candidates that the trees rate as personal data.

    ``label`` is 1 inside base spans, 0 for other numbers and null where nothing is known.
    All labelled candidates take part in learning or in setting the threshold, equal ones as
    one row with their number as its weight.
    """
    spark = candidates.sparkSession
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = materialize(labelled_formats(candidates), fresh_dir(spark, "formats"))
    # In a large corpus the written examples keep their say.
    weight = max(1.0, (known.agg(F.sum("n")).first()[0] or 0) / CANDIDATES_PER_EXAMPLE)
    written = spark.createDataFrame([(label, before, value) for before, value, label in EXAMPLES], "label int, before string, value string")
    learned = known.where("NOT apart").unionByName(_features(written).withColumn("n", F.lit(weight)), allowMissingColumns=True)
    trees = GBTClassifier(labelCol="label", weightCol="n", maxIter=10, maxDepth=4, minInstancesPerNode=1, seed=7, cacheNodeIds=False)
    model = trees.fit(assembler.transform(learned).select("label", "features", F.col("n").cast("double").alias("n")))

    def rated(frame: DataFrame) -> DataFrame:
        return model.transform(assembler.transform(frame)).withColumn("score", vector_to_array("probability")[1])

    # At most 101 rows: labelled candidates kept apart, by score.
    steps = rated(known.where("apart")).groupBy(F.floor(F.col("score") * 100).alias("step")).agg(F.sum(F.col("label") * F.col("n")), F.sum("n")).collect()
    threshold, good, all_of_them = 0.5, 0, 0
    for step, positive, n in sorted(steps, reverse=True):
        good, all_of_them = good + positive, all_of_them + n
        if good < precision * all_of_them:
            threshold = max(threshold, (step + 1) / 100)
            break
    return rated(_features(candidates.where("NOT covered"))).where(F.col("score") >= threshold)


def find_personal_data(docs: DataFrame, precision: float = 0.95) -> DataFrame:
    """Spans of personal data in every text.

    Returns ``doc_id``, ``base`` and ``spans``, arrays of ``start``, ``rank``, ``end`` and
    ``kind`` ordered by start and kind; places are code points, ends exclusive.  ``spans``
    adds to the base spans the chosen candidates, of kind ``number`` or ``key``, that overlap
    none of them.  Null texts have no spans.  Rows that repeat a ``doc_id``, or have none,
    share their added spans.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "spans")
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    read.select("doc_id", _base_spans(F.col("text")).alias("base"), _candidates(F.col("text")).alias("candidates")).write.mode("overwrite").parquet(folder)
    found = spark.read.parquet(folder)

    overlap = F.exists("base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start")))
    candidates = (
        found.select("doc_id", "base", F.inline("candidates"))
        .withColumn("covered", overlap)
        .withColumn("label", F.when(F.col("covered"), 1).when(F.col("kind") == "number", 0))
        .drop("base")
    )
    rank = F.when(F.col("kind") == "number", len(KINDS)).otherwise(len(KINDS) + 1)
    chosen = (
        _choose(candidates, precision)
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.collect_set(F.struct("start", rank.alias("rank"), "end", "kind")).cast(f"array<{SPAN}>").alias("added"))
    )
    return found.join(chosen, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", "base", F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(f"array<{SPAN}>")))).alias("spans")
    )


def written_out(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
