"""Near-equal lines by an exact set-similarity join over their tokens, which are runs of five words.

Two lines match when the Jaccard similarity of their token sets is at least a threshold. With the tokens of every
line in one common order, rarest first, matching lines share a token within a short prefix; the sizes of the sets, the
places of that token and short sketches of the sets rule out most other pairs, and the rest are compared in full. A line
that matches an earlier one, by doc_id and line number, is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.text import whole
from shelfwise.session import materialize

SIMILARITY = 0.8
TOKEN_WORDS = 5
BUCKETS = 1 << 16
LEVELS_PER_OCTAVE = 4
LINE = ["doc_id", "line"]


def _split_lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: doc_id, line (its number from 0), its ``words`` and ``class``, a digest of these."""
    # The outer form, here and for runs: for the other, Spark adds a filter that works out the whole array once more.
    split = docs.select("doc_id", F.posexplode_outer(F.split(whole(F.col("text")), "\n")).alias("line", "line_text"))
    return _with_words(split)


def _with_words(lines: DataFrame) -> DataFrame:
    # Splitting at a plain space takes no pattern matching; few lines have other white space.
    spaced = F.when(F.col("line_text").rlike(r"[\x09-\x0D]"), F.regexp_replace("line_text", r"[\x09-\x0D]", " ")).otherwise(F.col("line_text"))
    found = lines.where(F.col("line_text").rlike(r"[^\x20\x09-\x0D]")).select(
        "doc_id", "line", F.array_remove(F.split(spaced, " "), "").alias("words"))
    return found.withColumn("class", F.unhex(F.md5(F.array_join("words", " ").cast("binary"))))


def _with_runs(lines: DataFrame) -> DataFrame:
    """Add ``runs``: hashes of the runs of five words in the line's column ``words``; a shorter line is one run.

    Hashes of neighbours are combined: two words, then two pairs, then the fifth word. Pairs are a column of their own,
    since Spark would else work them out once for each place that reads them.
    """
    n = F.greatest(F.size("words"), F.lit(1))
    pair = lambda a, b: F.xxhash64(a, b)
    lines = lines.withColumn("pairs", F.zip_with("words", F.slice("words", F.lit(2), n), pair))
    fours = F.zip_with("pairs", F.slice("pairs", F.lit(3), n), pair)
    fives = F.zip_with(fours, F.slice("words", F.lit(TOKEN_WORDS), n), pair)
    return lines.withColumn("runs", F.slice(fives, F.lit(1), F.greatest(n - TOKEN_WORDS + 1, F.lit(1)))).drop("pairs")


def _bucket(run: Column) -> Column:
    return run.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def _rarity(docs: DataFrame) -> Column:
    """Array of BUCKETS levels, the logarithm of how many runs of words in all documents have their hash there."""
    runs = _with_runs(_split_lines(docs)).select(F.explode_outer("runs").alias("run"))
    counts = runs.groupBy(_bucket(F.col("run")).alias("bucket")).count()
    level = F.round(F.log2(F.col("count") + 1) * LEVELS_PER_OCTAVE).cast("int")
    levels = [0] * BUCKETS
    for at, found in counts.select("bucket", level).collect():
        levels[at] = found
    return F.split(F.lit(",".join(map(str, levels))), ",").cast("array<int>")  # folded into one constant


def _tokens(rarity: Column) -> Column:
    """The line's distinct tokens as numbers in the common order: by how often their bucket occurs, then by hash."""
    def key(run: Column) -> Column:
        return F.shiftleft(F.get(rarity, _bucket(run)).cast("long"), 54).bitwiseOR(F.shiftrightunsigned(run, 10))

    return F.sort_array(F.array_distinct(F.transform("runs", key)))


def _sketch(bit: int) -> Column:
    """The parities of 64 groups of the column ``set``; both sketches together differ in no more bits than sets in tokens."""
    half = F.filter("set", lambda key: key.bitwiseAND(F.lit(64)) == bit)
    return F.aggregate(half, F.lit(0).cast("long"), lambda bits, key: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), key.bitwiseAND(F.lit(63)).cast("int"))))


def _index(docs: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """What the search for matches reads: lines, classes, shared tokens and token sets.

    Lines (doc_id, line, class) with equal words are one class, and ``first`` is the first line of a class. There is a row
    for each token in the prefix of a class that another prefix holds too, and a ``set`` for each class with such a token.
    """
    rarity = _rarity(docs)
    keyed = _with_runs(_split_lines(docs)).select(*LINE, "class", _tokens(rarity).alias("keys"))
    size = F.size("keys")
    prefix = F.slice("keys", F.lit(1), size - F.ceil(F.lit(similarity) * size - 1e-9).cast("int") + 1)
    lines = materialize(keyed.select(*LINE, "class", prefix.alias("prefix")), "lines")
    first = F.min(F.struct(*LINE)).alias("first")
    classes = materialize(lines.groupBy("class").agg(first), "line-classes")

    # Most tokens occur once, so their rows are narrow: the first line stands for its class.
    posted = lines.groupBy("class").agg(first, F.any_value("prefix").alias("prefix")).select("first", F.posexplode("prefix").alias("place", "key"))
    shared = materialize(posted.withColumn("held_by", F.count("*").over(Window.partitionBy("key"))).where("held_by > 1").drop("held_by"),
                         "shared-tokens")
    # Only lines that share a token are split again, for all their tokens.
    wanted = shared.select("first.*").groupBy("doc_id").agg(F.collect_set("line").alias("wanted"))
    again = docs.select("doc_id", F.split(whole(F.col("text")), "\n").alias("all_lines")).join(wanted, "doc_id").select(
        "doc_id", "all_lines", F.explode("wanted").alias("line")).select("doc_id", "line", F.get("all_lines", F.col("line")).alias("line_text"))
    sets = _with_runs(_with_words(again.where("line_text IS NOT NULL")).dropDuplicates([*LINE, "class"])).select(
        F.struct(*LINE).alias("first"), "class", _tokens(rarity).alias("set"))
    sets = materialize(sets.withColumns({"size": F.size("set"), "even": _sketch(0), "odd": _sketch(64)}), "token-sets")

    tokens = materialize(shared.join(sets, "first").withColumn("before", F.slice("set", F.lit(1), F.col("place"))).drop("set"), "sketched-tokens")
    return lines.select(*LINE, "class"), classes, tokens, sets.select("class", "set")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs of classes (earlier, later) whose whole token sets are similar enough."""
    common = F.size(F.array_intersect("a", "b"))
    return pairs.join(sets.select(F.col("class").alias("earlier"), F.col("set").alias("a")), "earlier").join(
        sets.select(F.col("class").alias("later"), F.col("set").alias("b")), "later").where(
        common >= similarity * (F.size("a") + F.size("b") - common) - 1e-9).select(pairs.columns)


def _links(tokens: DataFrame, later: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Every pair of classes that match, the later of which has its tokens in ``later``.

    Pairs are (earlier, later) by first lines, with the documents of these as ``earlier_doc`` and ``later_doc``.
    """
    other = later.select("key", *[F.col(c).alias(f"o_{c}") for c in later.columns if c != "key"])
    n, m, i, j = (F.col(c) for c in ("size", "o_size", "place", "o_place"))
    # A pair meets at its first common token only; size and place must leave room for enough others.
    room = (F.least(n, m) >= similarity * F.greatest(n, m) - 1e-9) & (
        F.least(n - i, m - j) >= F.ceil(F.lit(similarity / (1 + similarity)) * (n + m) - 1e-9))
    apart = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"o_{c}"))) for c in ("even", "odd"))
    close = apart <= (1 - similarity) / (1 + similarity) * (n + m) + 1e-9
    pairs = materialize(tokens.join(other, "key").where((F.col("first") < F.col("o_first")) & room & close & ~F.arrays_overlap("before", "o_before")).select(
        F.col("class").alias("earlier"), F.col("o_class").alias("later"),
        F.col("first.doc_id").alias("earlier_doc"), F.col("o_first.doc_id").alias("later_doc")), "pairs")
    return materialize(_verified(pairs, sets, similarity).distinct(), "links-of-classes")


def _follow_a_leader(tokens: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Classes that match the class which comes first for most of their tokens; one comparison for each class."""
    leaders = tokens.groupBy("key").agg(F.min(F.struct("first", "class")).alias("leader"))
    pairs = tokens.select("key", "class", "first").join(leaders, "key").where(F.col("leader.first") < F.col("first")).groupBy(
        F.col("class").alias("later")).agg(F.mode("leader.class").alias("earlier"))
    return _verified(pairs, sets, similarity).select(F.col("later").alias("class"))


def similar_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The lines to remove: (doc_id, line) of each one that matches an earlier line; ``line`` counts from 0.

    Lines end at a line feed. Lines without a word never match. Repeated rows of ``docs`` share their (doc_id, line),
    so their lines are judged once and not against each other.

    One match is enough to remove a line. In a large group of near-equal lines most match its first one, so only the
    others are held against all earlier lines.
    """
    lines, classes, tokens, sets = _index(docs, similarity)
    followers = materialize(_follow_a_leader(tokens, sets, similarity), "followers")
    links = _links(tokens, tokens.join(followers, "class", "left_anti"), sets, similarity)
    later = followers.union(links.select("later")).distinct().withColumn("all", F.lit(True))
    return lines.join(classes.join(later, "class", "left"), "class").where(
        F.col("all") | (F.struct(*LINE) > F.col("first"))).select(*LINE).distinct()


def line_links(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, component_id, n_links, lines and n_removed.

    n_links sums, over the document's lines, how many other lines of any document match each. component_id is the
    smallest doc_id that such links reach. ``lines`` are the numbers of the n_removed lines that match an earlier one.
    Equal lines are counted by the size of their class, never paired.
    """
    lines, classes, tokens, sets = _index(docs, similarity)
    links, lines = _links(tokens, tokens, sets, similarity), lines.distinct()
    sizes = materialize(lines.groupBy("class").agg(F.count("*").alias("n")), "class-sizes")
    ends = links.select(F.col("later").alias("class"), F.col("earlier").alias("other"), F.lit(True).alias("all")).union(
        links.select("earlier", "later", F.lit(False)))
    near = ends.join(sizes.select(F.col("class").alias("other"), F.col("n").alias("m")), "other").groupBy("class").agg(
        F.sum("m").alias("m"), F.max("all").alias("all"))
    linked = classes.join(sizes, "class").join(near, "class", "left").select(
        "class", "first", (F.col("n") - 1 + F.coalesce("m", F.lit(0))).alias("links"), F.coalesce("all", F.lit(False)).alias("all"))
    matched = materialize(lines.join(linked.where("links > 0"), "class").select(
        *LINE, "links", F.col("first.doc_id").alias("first_doc"), (F.col("all") | (F.struct(*LINE) > F.col("first"))).alias("gone")), "matched-lines")

    components = connected_components(matched.select(F.col("doc_id").alias("a"), F.col("first_doc").alias("b")).union(
        links.select("later_doc", "earlier_doc")))
    figures = matched.groupBy("doc_id").agg(
        F.sum("links").alias("n_links"), F.sort_array(F.collect_set(F.when(F.col("gone"), F.col("line")))).alias("lines"))
    found = docs.select("doc_id").distinct().join(figures, "doc_id", "left").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    gone = F.coalesce("lines", F.array().cast("array<int>"))
    return found.select("doc_id", F.coalesce("component", "doc_id").alias("component_id"),
                        F.coalesce("n_links", F.lit(0)).alias("n_links"), gone.alias("lines"), F.size(gone).cast("long").alias("n_removed"))


def drop_similar_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the lines that match an earlier one, with n_lines and n_removed.

    Every row stays, with an empty text if all its lines went; a null text stays null. Columns of ``docs`` with the
    name of an added one are replaced.
    """
    added = ["n_lines", "n_removed"]
    given = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in added]).alias("row"))
    gone = similar_lines(docs, similarity).groupBy("doc_id").agg(F.collect_set("line").alias("gone"))
    found = given.join(gone, "doc_id", "left").withColumn("all_lines", F.split("text", "\n"))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter("all_lines", lambda x, i: ~F.array_contains("gone", i)), "\n"))
    kept = [text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c not in added]
    return found.select(*kept, F.coalesce(F.size("all_lines"), F.lit(0)).cast("long").alias("n_lines"),
                        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"))
