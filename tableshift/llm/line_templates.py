"""Drop lines that recur across documents, matched by template instead of by exact text.

Lines are parsed like log lines, by a tree of fixed depth: first by their number
of words, parted by single blanks, then by their leading words. Words with a digit
are variable fields from the start. In the tree, leading words with a capital letter
are left open too, because names vary: ``Dear Ann, your order`` and ``Dear Bob, your
order`` reach the same leaf and share ``Dear <*> your order``.

Each line keeps the words that most documents of its leaf have at the same place, as
many as a template needs, and the rarer ones are variable. A kept word must be about
as common as the line's other words. ``I do not`` opens many lines, but what follows
is far rarer, so such prose is no template however large the corpus is. A template
that enough documents hold is boilerplate, and its lines go, like those that enough
documents hold word for word.

Texts are cut into lines once, and the lines written where later steps read the columns
they need. Only 32- and 64-bit hashes of words, lines and leaves are shuffled, counted
within each task first, so a line that every document holds costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.llm.tables import column, discard, free_name, read_table, sieve, sifted, stored

# A whole word that holds a digit. It starts only at a word's start and never backtracks.
FIELD_WORD = r"(?<!\S)[^\s0-9]*+[0-9]\S*"
FIELD = "<*>"
BLANKS = " \t\r\f\x0b"
# A leading word with a capital letter, found the same way.
NAME = r"(?<![^ ])[^ A-Z]*+[A-Z][^ ]*"


def _masked_lines(text: Column) -> Column:
    """The lines of ``text``, fields masked; one for each of its raw lines."""
    lines = F.split(text, "\n")
    # Most lines hold no digit, and looking for one is far cheaper than looking for words with one.
    masked = F.transform(lines, lambda line: F.when(line.rlike("[0-9]"), F.regexp_replace(line, FIELD_WORD, FIELD)).otherwise(line))
    return F.when(text.rlike("[0-9]"), masked).otherwise(lines)


def text_lines(texts: DataFrame, depth: int, long_words: int) -> DataFrame:
    """The lines of the columns ``id`` and ``text`` that are not blank, stored; ``line`` is the hash of ``masked``.

    ``counted`` marks one row for each different line of a text. ``at`` is a line's place
    in its text. A text that repeats a line has rows of their own for its places, and
    ``at`` is NULL in its counted ones.
    """
    texts = texts.select("id", F.xxhash64("text").alias("text_hash"), _masked_lines(F.col("text")).alias("every"))
    texts = texts.withColumn("different", F.array_distinct("every"))
    repeats = F.size("different") < F.size("every")
    texts = texts.select(
        "id",
        "text_hash",
        repeats.alias("repeats"),
        F.size("different").alias("n_different"),
        F.when(repeats, F.concat("different", "every")).otherwise(F.col("different")).alias("lines"),
    )
    # The outer form keeps Spark from cutting each text a second time to see if it has lines.
    lines = texts.select("id", "text_hash", "repeats", "n_different", F.posexplode_outer("lines").alias("row", "masked"))
    lines = lines.withColumn("masked", F.trim("masked", F.lit(BLANKS))).where("masked <> ''")
    counted = F.col("row") < F.col("n_different")
    n_words = F.octet_length("masked") - F.octet_length(F.replace("masked", F.lit(" "))) + 1
    # Two documents are enough for a long line, so its leaf takes more words to keep chance out.
    lead = F.substring_index("masked", " ", depth)
    lead = F.when(F.col("n_words") >= long_words, F.substring_index("masked", " ", 3 * depth)).otherwise(lead)
    lines = lines.withColumn("n_words", n_words).select(
        "id",
        "text_hash",
        counted.alias("counted"),
        F.when(~F.col("repeats"), F.col("row")).when(~counted, F.col("row") - F.col("n_different")).alias("at"),
        F.xxhash64("masked").alias("line"),
        "n_words",
        F.xxhash64("n_words", F.regexp_replace(lead, NAME, FIELD)).alias("leaf"),
        F.when(counted, F.col("masked")).alias("masked"),
    )
    return stored(lines, "text-lines")


def _known(held: DataFrame, lines: DataFrame) -> DataFrame:
    """The rows of ``held`` whose ``line`` may be one of ``lines``; the others are not worth a shuffle."""
    return sifted(held, F.col("line"), sieve(lines, "line"), "known").where("known").drop("known")


def _in_two_texts() -> Column:
    """Aggregate: whether the rows come from different texts."""
    return F.min("text_hash") < F.max("text_hash")


def _busy_lines(held: DataFrame, min_docs: int, long_words: int) -> DataFrame:
    """``(line, leaf, words, docs)``: the different lines of leaves that enough documents reach, words as hashes."""
    enough = F.when(F.col("n_words") >= long_words, 2).otherwise(min_docs)
    leaves = stored(held.groupBy("leaf", enough.alias("enough")).agg(F.count(F.lit(1)).alias("docs")).where("docs >= enough").select("leaf"), "busy-leaves")
    words = F.transform(F.split("masked", " "), lambda word: F.when(word == FIELD, 0).otherwise(F.hash(word)))
    busy = sifted(held, F.col("leaf"), sieve(leaves, "leaf"), "busy").where("busy")
    return stored(busy.select("line", "leaf", words.alias("words")).groupBy("line", "leaf", "words").agg(F.count(F.lit(1)).alias("docs")), "busy-lines")


def _templates(lines: DataFrame, min_docs: int, depth: int, constant_share: float, even_share: float, long_words: int) -> DataFrame:
    """``(line, template)``; a template is known by its hash, and NULL where a line's constant words do not do."""
    # A line alone in its leaf shares a template with no other.
    several = lines.groupBy("leaf").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low < high").select("leaf")
    lines = stored(lines.join(several, "leaf", "left_semi"), "lines-with-others")
    placed = lines.select("line", "docs", "leaf", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "word")).where("word <> 0")
    placed = placed.withColumn("place", F.xxhash64("leaf", "at", "word"))
    enough = F.when(F.col("n_words") >= long_words, 2).otherwise(min_docs)
    common = stored(placed.groupBy("place", enough.alias("enough")).agg(F.sum("docs").alias("n")).where("n >= enough").select("place", "n"), "common-words")
    met = sifted(placed, F.col("place"), sieve(common, "place"), "met").where("met").select("line", "n_words", "at", "word", "place")
    parts = met.join(common, "place").groupBy("line", "n_words").agg(F.collect_list(F.struct("at", "word", "n")).alias("parts"))
    needed = F.ceil(constant_share * F.col("n_words")).cast("int")
    # Fields count as constant: they are the same in all lines of the template.
    fields = lines.select("line", F.size(F.filter("words", lambda w: w == 0)).alias("fields"), F.exists(F.slice("words", depth + 1, F.greatest(F.size("words"), F.lit(1))), lambda w: w != 0).alias("goes_on"))
    least_parts = F.greatest(needed - F.col("fields"), F.lit(1))
    parts = parts.join(fields, "line").where(F.size("parts") >= least_parts)
    counts = F.sort_array("parts.n", asc=False)
    beyond = F.array_max(F.transform(F.filter("parts", lambda part: part["at"] >= depth), lambda part: part["n"]))
    # Lines that agree on more words than needed also agree on the commonest of them.
    rarest = F.get(counts, least_parts - 1)
    rarest = F.when(~F.col("goes_on"), rarest).when(beyond.isNotNull() & rarest.isNotNull(), F.least(rarest, beyond))

    def template(least: Column) -> Column:  # an argument is worked out once, not for every word
        kept = F.filter("parts", lambda part: part["n"] >= least)
        return F.xxhash64("n_words", F.sort_array(F.transform(kept, lambda part: F.struct(part["at"], part["word"]))))

    even = F.when(rarest >= even_share * F.get(counts, 0), rarest)
    return parts.select("line", F.get(F.transform(F.filter(F.array(even), lambda n: n.isNotNull()), template), 0).alias("template"))


def recurring_lines(
    held: DataFrame, min_docs: int, depth: int, constant_share: float, even_share: float, long_words: int
) -> DataFrame:
    """``line``, the hashes of the masked lines of recurring templates among those of ``text_lines``."""
    held = held.where("counted")
    lines = _busy_lines(held, min_docs, long_words)
    # A line is also a template of its own, without variable words.
    templates = _templates(lines, min_docs, depth, constant_share, even_share, long_words).unionByName(lines.select("line", F.col("line").alias("template")))
    sizes = lines.select("line", "docs", F.when(F.size("words") >= long_words, 2).otherwise(min_docs).alias("enough"))
    written = stored(templates.join(sizes, "line"), "line-templates")
    # Filtered only now: before the write, Spark would work out each template twice.
    templates = written.where("template IS NOT NULL")
    likely = templates.groupBy("template", "enough").agg(F.sum("docs").alias("docs")).where("docs >= enough").select("template")
    likely = stored(templates.join(likely, "template", "left_semi").select("line", "template", "enough"), "likely-templates")
    discard(written)
    discard(lines)
    # The sums count a document once for each of its lines, so count documents now.
    recurring = (
        _known(held.select("id", "text_hash", "line"), likely)
        .join(likely, "line")
        .groupBy("template", "enough")
        .agg(F.count_distinct(F.xxhash64("id", "text_hash")).alias("docs"), _in_two_texts().alias("in_two"))
        .where((F.col("docs") >= min_docs) | ((F.col("enough") == 2) & F.col("in_two")))
    )
    return stored(likely.join(recurring.select("template"), "template", "left_semi").select("line").distinct(), "recurring-lines")


def drop_recurring_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 10,
    depth: int = 3,
    constant_share: float = 0.6,
    even_share: float = 0.1,
    long_words: int = 50,
) -> DataFrame:
    """``docs`` without the lines whose template at least ``min_docs`` documents hold.

    Lines of ``long_words`` words or more hardly recur by chance, so two documents
    with different texts are enough for them.

    A template counts only if ``constant_share`` of its words are constant, at least
    one of them beyond the ``depth`` leading ones, and none of these is held by less than
    ``even_share`` of the documents that hold the commonest one at its place. So prose
    that merely opens alike stays. All lines of a recurring template go, in every
    document; drop exact copies of documents first if one of each should keep its text.
    Adds ``lines_dropped`` (with an underscore appended if
    the name is taken). Blank lines stay. A NULL text stays NULL, an empty one
    empty, both with 0 lines dropped. Rows that repeat id and text count as one
    document and are all rewritten alike.
    """
    texts = docs.select(column(docs, id_col).alias("id"), column(docs, text_col).alias("text"))
    held = text_lines(texts, depth, long_words)
    recurring = recurring_lines(held, min_docs, depth, constant_share, even_share, long_words)
    row_id, row_hash, cut, dropped = (free_name(docs, c) for c in ("cut_id", "cut_hash", "cut_lines", "lines_dropped"))
    cuts = stored(
        _known(held.where("at IS NOT NULL").select("id", "text_hash", "at", "line"), recurring)
        .join(recurring, "line", "left_semi")
        .groupBy(F.col("id").alias(row_id), F.col("text_hash").alias(row_hash))
        .agg(F.collect_set("at").alias(cut)),
        "line-cuts",
    )
    discard(held)
    text = column(docs, text_col)
    lines = F.split(text, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(cut))
    own_key = F.xxhash64(column(docs, id_col), F.xxhash64(text))
    holes = sieve(cuts.select(F.xxhash64(row_id, row_hash).alias("key")), "key")
    shorter = free_name(docs, "shorter")
    marked = sifted(docs, own_key, holes, shorter)
    same = column(docs, id_col).eqNullSafe(F.col(row_id)) & (F.xxhash64(text) == F.col(row_hash))
    # Bound to a name, a text is split once, not for each line that stays.
    rest = F.get(F.transform(F.array(lines), lambda every: F.array_join(F.transform(left, lambda at: F.get(every, at)), "\n")), 0)
    shortened = F.when(F.col(cut).isNull(), text).otherwise(rest)
    whole = marked.where(~F.col(shorter)).select(*[f"`{c}`" for c in docs.columns], F.lit(0).alias(dropped))
    return whole.unionByName(
        marked.where(F.col(shorter))
        .join(cuts, same, "left")
        .select(
            *[shortened.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns],
            F.coalesce(F.size(cut), F.lit(0)).alias(dropped),
        )
    )


def without_recurring_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` without the lines that recur across them, and how many lines each lost."""
    return drop_recurring_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))
