"""Mix sources to target weights in fixed-length blocks, with DataFrame operations only.

Each source's texts are laid end to end and cut into blocks of ``block_words`` words. The mix consists
of output shards. Each shard draws from a multinomial distribution how many of its slots go to
each source; a source's slots are numbered through all shards, and each takes the block that a pseudorandom
permutation of the source's blocks puts at its number. A source that the mix needs more than
once is passed through again before any block is taken a third time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terroir.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Repeating weights of the sources in code point order, and the mix's size relative to all texts.
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
#: A source's target stops at so many times its size.
MOST = 2
BLOCK_WORDS = 64
#: Slots, that is blocks, of an output shard.
SHARD_SLOTS = 1 << 14
#: A source's rows are numbered in so many separate groups, so no task orders a whole source.
GROUPS = 1024


def targets(sizes: DataFrame) -> DataFrame:
    """Target of each source: rows ``source, number, source_size, target``.

    Targets are in proportion to the weights as long as they stay within ``MOST`` times the source's
    size; what the small sources can't take is shared by the others. With sources ordered by how
    soon they fill up, the common level is the highest of the levels that remain after each.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("number") % len(WEIGHTS) + 1).cast("int"))
    full = (MOST * F.col("source_size")).cast("double")
    rows = totals.withColumn("number", number).withColumn("weight", weight).withColumn("full", full)
    order = Window.orderBy(F.col("full") / F.col("weight"), "number")
    earlier = F.coalesce(F.sum("full").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy())
    level = F.max("level").over(Window.partitionBy())
    rows = rows.withColumn("level", (SHARE * everything - earlier) / later)
    return rows.select("source", "number", "source_size", F.least("full", F.col("weight") * level).alias("target"))


def before(rows: DataFrame, group: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the same source ``number``.

    Rows come in the order of ``group``, then ``order``. Each group is summed up by itself and then
    moved by the total of the groups before it.
    """
    rows = rows.withColumn("group", group)
    inside = Window.partitionBy("number", "group").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy("number", "group").agg(F.sum(value).alias("all"))
    earlier = Window.partitionBy("number").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("number", "group", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("moved"))
    summed = rows.withColumn("inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return summed.join(groups.hint("merge"), ["number", "group"]).withColumn(name, F.col("inside") + F.col("moved")).drop("group", "inside", "moved")


def spread(rows: DataFrame, *by: str) -> DataFrame:
    """Deal few short rows to all tasks before they are exploded into many; a stated number is kept as it is."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def numbers(sources: DataFrame, count: str, name: str, step: int = 100_000) -> DataFrame:
    """One row ``(number, name)`` for each of 0 to ``count - 1``; long runs are spread over the tasks."""
    rows = sources.where(F.col(count) > 0).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1, F.lit(step).cast("long"))).alias("from")
    )
    last = F.least(F.col("from") + step, F.col(count)) - 1
    return spread(rows, "number", "from").select("*", F.explode(F.sequence("from", last)).alias(name)).drop("from")


def draws(sources: DataFrame, seed: int, shard_slots: int) -> DataFrame:
    """Multinomial source counts of every output shard: rows ``shard, number, drawn``.

    ``sources`` has ``number, slots``. Each of a shard's ``shard_slots`` slots (the last shard may have fewer)
    picks a source with a chance in proportion to ``slots``. A source that no shard picked
    gets one count in the first shard, so that even the smallest has a place in the mix. Every slot looks
    its source up in a list of all sources, so these should be few.
    """
    ends = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    ended = sources.where("slots > 0").select("number", F.sum("slots").over(ends).alias("end"))
    plan = ended.agg(F.sort_array(F.collect_list(F.struct("end", "number"))).alias("ends"), F.max("end").alias("total")).where("total > 0")
    shards = F.ceil(F.col("total") / shard_slots)
    rows = spread(plan.select("*", F.explode(F.sequence(F.lit(0).cast("long"), shards - 1)).alias("shard")), "shard")
    last = F.least(F.lit(shard_slots).cast("long"), F.col("total") - F.col("shard") * shard_slots) - 1
    slots = rows.select("ends", "total", "shard", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("place"))
    at = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "shard", "place"), 11) / F.lit(float(1 << 53)) * F.col("total")
    picked = slots.withColumn("at", at).select("shard", F.element_at(F.filter("ends", lambda e: e["end"] > F.col("at")), 1)["number"].alias("number"))
    counts = picked.groupBy("shard", "number").agg(F.count("*").alias("drawn"))
    missed = sources.where("slots > 0").join(counts.select("number").distinct(), "number", "left_anti")
    return counts.unionByName(missed.select(F.lit(0).cast("long").alias("shard"), "number", F.lit(1).cast("long").alias("drawn")))


def shares(sources: DataFrame, seed: int, shard_slots: int) -> DataFrame:
    """The slots of each source that every shard holds: ``shard, number, blocks, first, next`` (``next`` excluded).

    The shards' draws add up to a source's slots only on average. Each source's counts are therefore
    scaled by one common factor, close to one, so that together they meet the target exactly.
    """
    drawn = stored(draws(sources, seed, shard_slots), "draws")
    laid = before(drawn, F.floor(F.col("shard") / GROUPS), ["shard"], F.col("drawn"), "earlier")
    every = drawn.groupBy("number").agg(F.sum("drawn").alias("every")).join(sources, "number")
    scale = F.col("slots") / F.col("every")
    first, end = F.round(F.col("earlier") * scale).cast("long"), F.round((F.col("earlier") + F.col("drawn")) * scale).cast("long")
    return laid.join(every.hint("merge"), "number").select("shard", "number", "blocks", first.alias("first"), end.alias("next"))


def mix(sources: DataFrame, seed: int = 11, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """Fill the output's slots: rows ``shard, slot, number, block``, with one block for each slot.

    Each shard takes as many slots of a source as it drew. Slots and blocks grow
    with the texts, but Spark estimates them from the few sources they are made of; the joins
    therefore ask for a merge, or one side would be broadcast.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = sources.where("source_size > 0").withColumn("blocks", blocks).select(
        "number", "blocks", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long").alias("slots")
    )
    keyed = numbers(sources, "blocks", "block").withColumn("key", F.xxhash64(F.lit(seed), "number", "block"))
    placed = before(keyed, F.pmod(F.shiftrightunsigned("key", 40), F.lit(GROUPS)), ["key", "block"], F.lit(1), "index")
    held = spread(shares(sources, seed, shard_slots).where("first < next"), "shard", "number")
    slots = held.select("shard", "number", "blocks", F.explode(F.sequence("first", F.col("next") - 1)).alias("slot"))
    slots = slots.select("shard", "number", "slot", F.pmod("slot", "blocks").alias("index"))
    return slots.join(placed.select("number", "index", "block").hint("merge"), ["number", "index"]).select("shard", "slot", "number", "block")


def layout(documents: DataFrame, block_words: int) -> tuple[DataFrame, DataFrame]:
    """Lay the sources' texts end to end and cut them into blocks.

    Returns the sources' targets and one row for each document and block it reaches into: ``doc_id, copy, number,
    size, start, block, from, words``, where ``from`` and ``words`` are a stretch of the document. A document without
    words has one row of zeros. ``copy`` tells rows with the same ``doc_id`` apart.
    """
    sizes = documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), text_key().alias("hash")
    )
    sizes = stored(sizes.select("doc_id", "source", "size", copy().alias("copy")), "sizes")
    sources = stored(targets(sizes), "targets")
    numbered = sizes.join(sources.select(F.col("source").alias("name"), "number"), F.col("source").eqNullSafe(F.col("name")))
    laid = before(
        numbered, F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)), ["doc_id", "copy"], F.col("size"), "start"
    ).select("doc_id", "copy", "number", "size", "start")
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    # Documents without words get made-up blocks below zero, which spreads them over the tasks of the join.
    nowhere = F.array(-1 - F.pmod(F.xxhash64("doc_id", "copy"), F.lit(1 << 20)))
    cut = laid.select("*", F.explode(F.when(F.col("size") > 0, F.sequence(first, last)).otherwise(nowhere)).alias("block"))
    begin = F.greatest(F.col("block") * block_words, "start")
    end = F.least((F.col("block") + 1) * block_words, F.col("start") + F.col("size"))
    return sources, cut.select(
        "*",
        F.when(F.col("size") > 0, begin - F.col("start")).otherwise(0).alias("from"),
        F.when(F.col("size") > 0, end - begin).otherwise(0).alias("words"),
    )


def pieces(documents: DataFrame, seed: int = 11, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Which words of every document the mix takes, and how often.

    Returns the sources' targets and the rows of :func:`layout` with ``times``, how many slots of all shards hold
    the block, and ``shard``, the first of these shards.
    """
    sources, cut = layout(documents, block_words)
    times = mix(sources, seed, block_words).groupBy("number", "block").agg(F.count("*").alias("times"), F.min("shard").alias("shard"))
    taken = cut.join(times.hint("merge"), ["number", "block"], "left")
    return sources, taken.withColumn("times", F.coalesce("times", F.lit(0)))


def text_key() -> Column:
    """Orders rows with the same ``doc_id``."""
    return F.xxhash64("text", "source")


def copy() -> Column:
    """Numbers the rows with the same ``doc_id``, which have ``hash`` (:func:`text_key`) and ``size``."""
    return F.row_number().over(Window.partitionBy("doc_id").orderBy("hash", "size"))


def mixture(documents: DataFrame, seed: int = 11, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How much of every document the mix takes: ``doc_id, size, source_size, target, taken, first_shard``.

    One row for each row of ``documents``; sizes count words, ``taken`` counts repeats, and ``first_shard`` is the
    first output shard with words of the document (null if none has). A null source is a
    source of its own, ordered last; null and empty texts have size zero and nothing is taken from
    them. Repeated rows are laid out one after the other. Reruns take the same words.
    """
    sources, taken = pieces(documents, seed, block_words)
    whole = taken.groupBy("number", "doc_id", "copy", "size").agg(
        F.sum(F.col("words") * F.col("times")).alias("taken"), F.min("shard").alias("first_shard")
    )
    return whole.join(sources, "number").select("doc_id", "size", "source_size", "target", "taken", "first_shard")


def stretches_of(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """Join documents with their chosen ``stretches`` (``doc_id, copy, stretches``): rows ``row, parts, stretches``.

    ``row`` is the whole row and ``parts`` are the text's words, each with the white space after it.
    """
    whole = F.struct(*documents.columns).alias("row")
    rows = documents.select("doc_id", text_key().alias("hash"), F.regexp_count("text", F.lit(WORD)).alias("size"), whole)
    rows = rows.select("doc_id", copy().alias("copy"), "row")
    chosen = chosen.select(F.col("doc_id").alias("id"), F.col("copy").alias("nth"), "stretches")
    found = rows.join(chosen, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("nth")))
    return found.select("row", "stretches", F.regexp_extract_all("row.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0)).alias("parts"))


def output_shards(documents: DataFrame, seed: int = 11, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The mix itself: rows ``shard, place, source, text``, one for each slot, with the words of its block.

    ``place`` orders a shard's slots pseudorandomly, so that a reader meets its sources mixed. Words are joined by
    one space; a source's last block may be shorter. Null and empty texts are in no block.
    """
    sources, cut = layout(documents, block_words)
    stretch = F.struct("number", "block", "start", "from", "words")
    chosen = cut.where("words > 0").groupBy("doc_id", "copy").agg(F.collect_list(stretch).alias("stretches"))
    rows = stretches_of(documents, chosen).select("parts", F.explode("stretches").alias("s"))
    said = F.transform(F.slice("parts", (F.col("s.from") + 1).cast("int"), F.col("s.words").cast("int")), lambda w: F.rtrim(w, F.lit(" \t\n\v\f\r")))
    part = F.struct((F.col("s.start") + F.col("s.from")).alias("at"), F.array_join(said, " ").alias("text"))
    blocks = rows.groupBy("s.number", "s.block").agg(F.sort_array(F.collect_list(part))["text"].alias("texts"))
    slots = mix(sources, seed, block_words, shard_slots).join(blocks.hint("merge"), ["number", "block"])
    place = F.row_number().over(Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), "number", "slot"), "number", "slot"))
    return slots.join(sources, "number").select("shard", place.alias("place"), "source", F.array_join("texts", " ").alias("text"))


def mixed_documents(documents: DataFrame, seed: int = 11, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents as the mix holds them: the words taken, in order, a second pass after the first.

    Keeps all columns; ``text`` is replaced, and ``n_chars`` too if there is one. White space within a
    stretch stays as it was. Documents of which nothing is taken are left out.
    """
    _, taken = pieces(documents, seed, block_words)
    stretch = F.struct("from", "words", "times")
    chosen = taken.where("times > 0 and words > 0").groupBy("doc_id", "copy").agg(F.sort_array(F.collect_list(stretch)).alias("stretches"))
    words = stretches_of(documents, chosen)

    def passed(times: int) -> Column:
        held = F.filter("stretches", lambda s: s["times"] >= times)
        return F.flatten(F.transform(held, lambda s: F.slice("parts", (s["from"] + 1).cast("int"), s["words"].cast("int"))))

    again = F.array_join(passed(2), "")
    text = F.concat(F.array_join(passed(1), ""), F.when(again != "", F.concat(F.lit("\n"), again)).otherwise(""))
    new = {"text": F.col("text")} | ({"n_chars": F.length("text").cast(documents.schema["n_chars"].dataType)} if "n_chars" in documents.columns else {})
    return words.select("row", text.alias("text")).select(*[new.get(c, F.col("row")[c]).alias(c) for c in documents.columns])


def mixture_job(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of the whole ``documents`` table takes."""
    return mixture(spark.read.parquet(f"{root}/documents.parquet"))
