"""Finding licenses with MinHash bands over text windows, in built-in functions only.

Templates are classed by size, and texts are cut into half-overlapping windows for each class, wide enough
that a license lies wholly in one. A window is the set of its shingles that occur in any template; the others
could not add to a containment. Its MinHash bands retrieve templates, and exact containment decides.

A window of w shingles that contains a share c of a template's t has a Jaccard similarity with it of at least
j = ct / (w + t - ct). With r hashes per band, a class gets the least number of bands b for which the chance
of missing such a window, (1 - j^r)^b, stays below the given bound.

Licenses share wording and quote each other, so each word is then given to the best match that has it. A match
that is left with hardly any word lies inside a better one, and is dropped.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.frames import literal_table, salted_join, stored

MIN_CONTAINMENT = 0.8
MAX_MISS_PROBABILITY = 1e-4

# From this stride on, templates are whole licenses and not notices. Plain prose has many runs of three of their words
# but few of five, and a single hash of so many shingles is selective enough for a band.
WHOLE_STRIDE = 256
NOTICE_SHINGLE_WORDS, WHOLE_SHINGLE_WORDS = 3, 5
NOTICE_BAND_HASHES, WHOLE_BAND_HASHES = 2, 1

# A license may be this much longer than its template, such as by names and years, and still fit a window.
MAX_SPAN_RATIO = 1.25

# In ranking, a shingle of the template that the text lacks weighs as much as this many that it has.
MISSING_WEIGHT = 2

# Templates with more shingles or bands than this are joined by a shuffle.
MAX_BROADCAST_ROWS = 500_000


def hashes_per_band(stride: int) -> int:
    """How many hashes make a band in a class."""
    return WHOLE_BAND_HASHES if stride >= WHOLE_STRIDE else NOTICE_BAND_HASHES


def required_band_count(
    template_shingles: int, stride: int, min_containment: float, max_miss: float
) -> int:
    """How many bands find a template that a window of two strides contains, but for a chance of `max_miss`."""
    shared = min_containment * template_shingles
    jaccard = shared / (2 * stride + template_shingles - shared)
    return math.ceil(
        math.log(max_miss) / math.log1p(-(jaccard ** hashes_per_band(stride)))
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    max_miss: float = MAX_MISS_PROBABILITY,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """For each row its `doc_id`, its `matches` with the best first, and the `license` of that one, or null.

    A match names a license, how many `shingles` of its best template a window has, their share of the template as
    `containment`, and the `first_word` of that place, counted from 0. More shingles found and fewer missing rank
    higher. Words are runs of letters and digits, in any case. Templates (`license`, `text`) may be notices or whole
    licenses; those without a license or three words are ignored, and those marked `last_resort` count only in a text
    that matches no other.

    Every row is judged by its own text, so null and repeated ids do not matter. Null and empty texts match nothing,
    and a very long text is searched whole. Other columns are ignored; an empty table gives no rows, and no templates
    give no matches.
    """
    patterns = stored(_shingle_templates(templates))
    classes = (
        patterns.groupBy("stride")
        .agg(F.min("size").alias("least"), F.sum("size"), F.count("*"))
        .collect()
    )
    bands = {
        stride: required_band_count(least, stride, min_containment, max_miss)
        for stride, least, _, _ in classes
    }
    table_rows = sum(
        shingles + count * bands[stride] for stride, _, shingles, count in classes
    )
    hinted: Callable[[DataFrame], DataFrame] = (
        F.broadcast if table_rows <= broadcast_rows else lambda rows: rows
    )
    settings = literal_table(
        docs.sparkSession,
        [
            (
                stride,
                bands[stride],
                hashes_per_band(stride),
                min_containment * least - 1e-9,
            )
            for stride, least, *_ in classes
        ],
        "stride int, bands int, hashes int, least double",
    )

    texts = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("version")).alias("document"),
        "text",
    )
    known = stored(patterns.select("stride", F.inline("spellings")).distinct())
    windows = stored(_find_candidate_windows(texts, hinted(known), settings))
    # Windows with the same content, such as a notice in a billion documents, are searched once.
    contents = stored(
        windows.select("content", "stride", "shingles").dropDuplicates(["content"])
    )
    index = stored(_explode_minhash_bands(patterns, "template", settings))
    candidates = (
        _explode_minhash_bands(contents, "content", settings)
        .join(hinted(index), "band")
        .select("content", "template")
    )
    wanted = patterns.select(
        "template", "license", "last_resort", "size", F.col("shingles").alias("wanted")
    )
    verified = (
        contents.join(candidates.distinct(), "content")
        .join(hinted(wanted), "template")
        .withColumn("found", F.array_intersect("shingles", "wanted"))
        .where(F.size("found") / F.col("size") >= min_containment)
        .select("content", "template", "license", "last_resort", "size", "found")
    )
    matches = salted_join(
        windows.drop("shingles"), stored(verified), ["content"], "document"
    )
    return _collect_document_matches(
        texts, _suppress_overlapping_matches(stored(matches), min_containment)
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)


def _extract_ngrams(texts: DataFrame, *keep: str) -> DataFrame:
    """For each `word` that begins a shingle, the `run` of words from there on, and the short shingle as `opening`."""
    count = F.greatest(F.size("words") - NOTICE_SHINGLE_WORDS + 1, F.lit(0))
    zipped = F.arrays_zip(
        *(F.slice("words", at + 1, count) for at in range(WHOLE_SHINGLE_WORDS))
    )
    runs = texts.select(*keep, _tokenize().alias("words")).select(
        *keep, F.posexplode(zipped).alias("word", "run")
    )
    return runs.withColumn("opening", _hash_ngram(NOTICE_SHINGLE_WORDS))


def _hash_ngram(words: int) -> Column:
    return F.xxhash64(*(F.col("run")[str(at)] for at in range(words)))


def _shingle_hash() -> Column:
    """The shingle that the class of `stride` takes from a run; null if the text ends too soon."""
    long_enough = F.col("run")[str(WHOLE_SHINGLE_WORDS - 1)].isNotNull()
    return F.when(F.col("stride") < WHOLE_STRIDE, F.col("opening")).when(
        long_enough, _hash_ngram(WHOLE_SHINGLE_WORDS)
    )


def _shingle_templates(templates: DataFrame) -> DataFrame:
    """Each `template` with the `stride` of its class, and its `size` distinct `shingles`, also with their openings."""
    last_resort = (
        F.col("last_resort").eqNullSafe(True)
        if "last_resort" in templates.columns
        else F.lit(False)
    )
    usable = templates.select(
        F.col("license").cast("string"), "text", last_resort.alias("last_resort")
    ).dropna()
    named = usable.withColumns(
        {
            "template": F.xxhash64(*usable.columns),
            "stride": F.pow(
                2, F.ceil(F.log2(F.size(_tokenize()) * MAX_SPAN_RATIO))
            ).cast("int"),
        }
    )
    about = "template", "license", "last_resort", "stride"
    return (
        _extract_ngrams(named, *about)
        .withColumn("shingle", _shingle_hash())
        .where("shingle IS NOT NULL")
        .groupBy(*about)
        .agg(F.collect_set(F.struct("opening", "shingle")).alias("spellings"))
        .selectExpr("*", "spellings.shingle AS shingles", "size(spellings) AS size")
    )


def _find_candidate_windows(
    texts: DataFrame, known: DataFrame, settings: DataFrame
) -> DataFrame:
    """The windows that have enough template shingles, sorted, to contain the least template of their class."""
    hits = (
        _extract_ngrams(texts, "document")
        .join(known, "opening")
        .where(F.col("shingle").eqNullSafe(_shingle_hash()))
    )
    return (
        hits.withColumn(
            "window", F.expr("explode(array(word div stride, word div stride - 1))")
        )
        .groupBy("document", "stride", "window")
        .agg(F.collect_set(F.struct("word", "shingle")).alias("places"))
        .withColumn("shingles", F.sort_array(F.array_distinct("places.shingle")))
        .join(F.broadcast(settings), "stride")
        .where(F.size("shingles") >= F.col("least"))
        .select(
            "document",
            "window",
            "stride",
            "shingles",
            "places",
            F.xxhash64("stride", "shingles").alias("content"),
        )
    )


def _explode_minhash_bands(
    sets: DataFrame, name: str, settings: DataFrame
) -> DataFrame:
    """The column `name` with each `band` of the MinHash signature of `shingles`."""
    least = "array_min(transform(shingles, shingle -> xxhash64(number, slot, shingle)))"
    band = f"xxhash64(stride, number, transform(sequence(1, hashes), slot -> {least}))"
    bands = f"explode(transform(sequence(1, bands), number -> {band})) AS band"
    return sets.join(F.broadcast(settings), "stride").selectExpr(name, bands)


def _suppress_overlapping_matches(
    matches: DataFrame, min_containment: float
) -> DataFrame:
    """Each `match` whose license wins more of its words than a match may lack. The least `match` is the best."""
    described = matches.selectExpr(
        "document",
        "window",
        "template",
        "size",
        f"""struct(
            last_resort, {MISSING_WEIGHT} * (size - size(found)) - size(found) AS rank, license,
            size(found) / size AS containment, size(found) AS shingles) AS match""",
        "places",
        "found",
    )
    one = ["document", "window", "template"]
    words = described.select(*one, "size", "match", F.inline("places")).join(
        described.select(*one, F.explode("found").alias("shingle")).hint("merge"),
        [*one, "shingle"],
    )
    winner = F.min("match").over(Window.partitionBy("document", "word"))["license"]
    return (
        words.withColumn("won", winner == F.col("match.license"))
        .groupBy(*one, "size", "match")
        .agg(
            F.count_if("won").alias("won"),
            F.min("word").cast("long").alias("first_word"),
        )
        .where(F.col("won") > (1 - min_containment) * F.col("size") + 1e-9)
        .select(
            "document",
            F.col("match").withField("first_word", F.col("first_word")).alias("match"),
        )
    )


def _collect_document_matches(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Keep the best and then earliest match of each license, and attach the list of them to every row."""
    best = matches.groupBy("document", "match.license").agg(
        F.min("match").alias("match")
    )
    lists = best.groupBy("document").agg(
        F.sort_array(F.collect_list("match")).alias("ranked")
    )
    counted = F.expr(
        "filter(coalesce(ranked, array()), match -> match.last_resort = ranked[0].last_resort)"
    )
    shown = F.transform(counted, lambda match: match.dropFields("last_resort", "rank"))
    rows = texts.select("document").join(stored(lists), "document", "left")
    return rows.select(
        "document.doc_id",
        F.get("ranked", 0)["license"].alias("license"),
        shown.alias("matches"),
    )
