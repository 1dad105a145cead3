"""Convert email or forum messages into chats by linking each to the message it quotes.

Quoted passages are hashed and joined to their earlier source messages in the same thread. The first
reply to a message continues its conversation, and each later reply starts a new one, so every turn
replies to the previous turn and no message is used twice.

Each text is parsed once. Replies that quote a full message are joined on a single hash; only the
remaining replies need a sentence-level join. Only built-in Spark functions are used, and no thread
is ever collected into a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    floor,
    inline,
    lit,
    lower,
    md5,
    min_by,
    replace,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from daytally.frames import materialize_to_storage
from daytally.functions.cells import named
from daytally.llm import quotes
from daytally.llm.columns import make_struct, text_or_empty, with_struct_fields
from daytally.operators.lookup import hot_key_join

MAX_TURNS = 64
DEFAULT_ROLE = "user"
# ChatML turn delimiters.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_IS_EARLIER = "original.thread <=> message.thread AND original < message"


def link_conversations(
    messages: DataFrame,
    *,
    thread_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per distinct message, with its conversation position and quotes stripped.

    Output columns are `conversation_id` (the first message's ID), `position` (zero-based),
    `message_id`, `reply_to`, `thread`, `order`, `role` and `text`. Other input columns are ignored.

    A message's parent is an earlier message quoted at the shallowest depth: one whose unquoted text
    matches that level exactly, or else the most quoted one, with rare sentences weighted higher.
    Ties prefer a message that itself quotes exactly the next level, then the text in which the
    quoted sentences first appeared, then the latest message (the nearest of identical ones).

    A message with no matching quote starts a conversation. Null thread IDs form their own thread,
    null order values sort first, and order ties are broken by `message_id`. Null text is treated as
    empty, long texts are not truncated, rows are deduplicated, and empty input gives empty output.
    """
    thread = named(thread_col)
    order = named(order_col)
    role = named(role_col).cast("string")
    parsed = materialize_to_storage(
        _parse_messages(messages, thread, order, role, text_or_empty(text_col)),
        "messages",
    )
    replies = _link_replies(parsed)
    links = replies.selectExpr("message.digest", "parent.digest AS parent")
    positions = links.join(_resolve_chain_positions(replies), "digest", "left")
    deduplicated = parsed.select("message.*", "role", "text").dropDuplicates(["digest"])
    return deduplicated.join(positions, "digest", "left").select(
        _hex_id(coalesce("head", "digest")).alias("conversation_id"),
        coalesce("position", lit(0)).alias("position"),
        _hex_id("digest").alias("message_id"),
        _hex_id("parent").alias("reply_to"),
        *("thread", "order", "role", "text"),
    )


def format_chats(turns: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Format the output of `link_conversations` as ChatML, in reply order.

    Output columns are `conversation_id`, `part`, `thread`, `reply_to` (of the first turn), `n_turns`
    and `chat`. Conversations longer than `max_turns` are split into parts, not truncated. Null roles
    default to `DEFAULT_ROLE`. ChatML delimiters in the content are escaped to prevent turn injection.
    """
    if max_turns < 1:
        raise ValueError(f"A chat must hold at least one turn, not {max_turns}")
    content = concat(coalesce("role", lit(DEFAULT_ROLE)), lit("\n"), "text")
    escaped = replace(content, lit("<|im_"), lit("< |im_"))
    turn = make_struct(
        position="position", text=concat(lit(TURN_START), escaped, lit(TURN_END))
    )
    part = floor(col("position") / max_turns).alias("part")
    return turns.groupBy("conversation_id", part, "thread").agg(
        min_by("reply_to", "position").alias("reply_to"),
        count("*").alias("n_turns"),
        array_join(sort_array(collect_list(turn)).text, "\n").alias("chat"),
    )


def _parse_messages(
    messages: DataFrame, thread: Column, order: Column, role: Column, text: Column
) -> DataFrame:
    """Parse each `message` into its `role`, unquoted `text`, `passages` and three passage hashes."""
    digest = md5(
        to_json(make_struct(thread=thread, order=order, role=role, text=md5(text)))
    )
    # Field order matters: within a thread, these structs compare in message order.
    message = make_struct(thread=thread, order=order, digest=unhex(digest))
    fields = make_struct(message=message, role=role, lines=quotes.parse_lines(text))
    lines = col("lines")
    passages = col("passages")
    content = make_struct(
        text=quotes.strip_quotes(lines), passages=quotes.extract_passages(lines)
    )
    parsed = with_struct_fields(messages.select(inline(array(fields))), content).drop(
        "lines"
    )
    hashes = {
        "own": quotes.unquoted_hash(passages),
        "quotation": quotes.quotation_hash(passages),
        "context": quotes.context_hash(passages),
    }
    return parsed.withColumns(hashes)


def _link_replies(parsed: DataFrame) -> DataFrame:
    """Find the `parent` of each `message` that quotes an earlier one."""

    def key_by_hash(hash_col: str, extra_col: str) -> DataFrame:
        return parsed.filter(col(hash_col).isNotNull()).select(
            "message", _thread_join_key(hash_col), extra_col
        )

    sources = key_by_hash("own", "quotation")
    originals = materialize_to_storage(_count_messages_per_key(sources), "originals")
    joined = hot_key_join(key_by_hash("quotation", "context"), originals, "key")
    # The parent is final only if exactly one source matches. `writers` is null if none is earlier.
    replies = joined.select(
        "message",
        col("original").alias("parent"),
        when(expr(_IS_EARLIER), col("writers")).alias("writers"),
        *(
            when(col("writers") > 1, col(name)).alias(name)
            for name in ("key", "context")
        ),
    )
    replies = materialize_to_storage(replies.distinct(), "replies")
    links = [replies.filter("writers = 1").select("message", "parent")]
    if not (ambiguous := replies.filter("writers > 1")).isEmpty():
        duplicate_sources = hot_key_join(sources, originals, "key").filter(
            "writers > 1"
        )
        candidates = duplicate_sources.withColumns(
            {"evidence": lit(0), "priority": lit(0)}
        )
        links.append(_select_best_parent(ambiguous, candidates))
    if not (unlinked := replies.filter("writers IS NULL").select("message")).isEmpty():
        links.append(
            _link_partial_quotes(parsed, materialize_to_storage(unlinked, "unlinked"))
        )
    return reduce(DataFrame.unionByName, links)


def _link_partial_quotes(parsed: DataFrame, unlinked: DataFrame) -> DataFrame:
    """Find the `parent` of each unlinked `message` that quotes a sentence from an earlier one.

    A reply's excerpt consists of its quoted sentences that have an earlier source, at the shallowest
    depth that has any. Candidate sources are scored once per distinct excerpt.
    """

    def explode_sentences(df: DataFrame, *extra_cols: str) -> DataFrame:
        exploded = df.select("message", *extra_cols, inline("passages"))
        return exploded.select(
            "message", *extra_cols, "depth", "length", _thread_join_key("hash")
        )

    replies = parsed.select("message", "context", "passages").dropDuplicates(
        ["message"]
    )
    quoted = explode_sentences(
        replies.join(unlinked, "message", "semi"), "context"
    ).filter("depth > 0")
    quoted = materialize_to_storage(quoted, "quoted")
    quoted_keys = materialize_to_storage(quoted.select("key").distinct(), "wanted")
    unquoted = (
        explode_sentences(parsed, "own", "quotation")
        .filter("depth = 0")
        .drop("depth", "length")
    )
    sources = materialize_to_storage(
        unquoted.join(quoted_keys, "key", "semi").distinct(), "written"
    )
    originals = _count_messages_per_key(
        sources, min_by("own", "message").alias("wording")
    )
    matched = hot_key_join(
        quoted, materialize_to_storage(originals, "originals"), "key"
    ).filter(_IS_EARLIER)
    # Common sentences are weaker evidence of the source, so down-weight them, but never to zero.
    weight = expr("greatest(length * 1000L div writers, 1)")
    sentence = make_struct(
        key="key", writers="writers", weight=weight, wording="wording"
    )
    levels = matched.groupBy("message", "context", "depth").agg(
        sort_array(collect_list(sentence)).alias("sentences")
    )
    shallowest = levels.groupBy("message", "context").agg(
        min_by("sentences", "depth").alias("level")
    )
    keyed_replies = materialize_to_storage(
        shallowest.withColumn("key", xxhash64("level.key")), "excerpts"
    )
    excerpts = keyed_replies.dropDuplicates(["key"]).selectExpr(
        "key AS excerpt", "inline(level)"
    )
    candidates = _score_candidate_sources(excerpts, sources).withColumnRenamed(
        "excerpt", "key"
    )
    return _select_best_parent(keyed_replies, candidates)


def _score_candidate_sources(excerpts: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute `evidence` and `priority` for each candidate source `message` of an `excerpt`.

    Uses prefix filtering: the best source scores at least the maximum sentence weight, so a message
    matching only common sentences with a lower total cannot win or tie. Those sentences generate no
    candidates, avoiding join fan-out on signatures and greetings, but still add to candidates' scores.
    """
    excerpt_window = Window.partitionBy("excerpt")
    cumulative_weight = F.sum("weight").over(excerpt_window.orderBy(desc("writers")))
    flagged = excerpts.withColumn(
        "telling", cumulative_weight >= F.max("weight").over(excerpt_window)
    )
    flagged = materialize_to_storage(flagged, "excerpts")
    prefix_matches = materialize_to_storage(
        flagged.filter("telling").join(sources, "key"), "candidates"
    )
    candidates = materialize_to_storage(
        prefix_matches.select("excerpt", "message").distinct(), "candidates"
    )
    unverified_pairs = candidates.join(flagged.filter("NOT telling"), "excerpt")
    matches = prefix_matches.unionByName(
        unverified_pairs.join(sources, ["message", "key"])
    )
    return matches.groupBy("excerpt", "message", "quotation").agg(
        F.sum("weight").alias("evidence"),
        F.sum(expr("if(own = wording, weight, 0)")).alias("priority"),
    )


def _select_best_parent(replies: DataFrame, candidates: DataFrame) -> DataFrame:
    """Select the best earlier candidate with the same `key` as the `parent` of each reply `message`.

    Both inputs are grouped by key alone and again by key and quoted context (the `queue` column),
    then range-partitioned in message order. Each reply takes the running maximum score over its own
    and all preceding partitions, which avoids a many-to-many join of replies and candidates.
    """

    def explode_group_keys(df: DataFrame, context_col: str) -> DataFrame:
        base_key = make_struct(queue="key", in_context=lit(False))
        context_key = make_struct(
            queue=xxhash64("key", context_col), in_context=lit(True)
        )
        group_keys = when(col(context_col).isNull(), array(base_key)).otherwise(
            array(base_key, context_key)
        )
        return df.select("*", inline(group_keys))

    score = struct("evidence", "in_context", "priority", "message").alias("claim")
    candidate_rows = explode_group_keys(candidates, "quotation").select(
        "queue", "message", score
    )
    reply_rows = explode_group_keys(replies, "context").select("queue", "message")
    combined = candidate_rows.unionByName(reply_rows, allowMissingColumns=True)
    partitioned = combined.repartitionByRange("queue", "message")
    with_partition_id = materialize_to_storage(
        partitioned.withColumn("slice", spark_partition_id()), "slices"
    )

    preceding_window = (
        Window.partitionBy("queue")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_max = with_partition_id.groupBy("queue", "slice").agg(
        F.max("claim").alias("claim")
    )
    preceding_max = partition_max.withColumn(
        "claim", F.max("claim").over(preceding_window)
    ).filter("claim IS NOT NULL")
    # Nulls sort first: the carried-over max leads its partition, and a message's reply row precedes its candidate row.
    partition_window = Window.partitionBy("queue", "slice").orderBy(
        "message", "claim.evidence"
    )
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    timeline = with_partition_id.unionByName(preceding_max, allowMissingColumns=True)
    reply_scores = timeline.withColumn(
        "best", F.max("claim").over(running_window)
    ).filter("claim IS NULL")
    best_matches = reply_scores.groupBy("message").agg(
        F.max("best").message.alias("original")
    )
    parents = best_matches.filter(_IS_EARLIER).withColumnRenamed("original", "parent")
    return materialize_to_storage(parents, "replies")


def _thread_join_key(hash_col: str) -> Column:
    return xxhash64("message.thread", hash_col).alias("key")


def _count_messages_per_key(sources: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the message count (`writers`) and earliest message (`original`) for each `key`."""
    earliest = F.min("message").alias("original")
    return sources.groupBy("key").agg(
        earliest, count("*").alias("writers"), *extra_aggs
    )


def _resolve_chain_positions(replies: DataFrame) -> DataFrame:
    """Return each first reply's `digest`, the `head` of its first-reply chain and its `position`.

    Pointer jumping doubles the distance each iteration, so a million-message chain takes twenty.
    No two unresolved messages in a chain point to the same ancestor, so the joins have no hot keys.
    """
    by_parent = replies.groupBy(col("parent.digest").alias("head"))
    first_replies = by_parent.agg(F.min("message").alias("reply"))
    pointers = materialize_to_storage(
        first_replies.selectExpr("reply.digest", "head", "1L AS position"), "chains"
    )
    resolved, distance = [], 1
    while not (unresolved := pointers.filter(col("position") == distance)).isEmpty():
        ancestors = reduce(DataFrame.unionByName, resolved, pointers).toDF(
            "head", "beyond", "further"
        )
        resolved.append(pointers.filter(col("position") < distance))
        next_pointers = unresolved.join(ancestors, "head", "left").selectExpr(
            "digest",
            "nvl(beyond, head) AS head",
            "position + nvl(further, 0) AS position",
        )
        pointers = materialize_to_storage(next_pointers, "chains")
        distance = 2 * distance
    return reduce(DataFrame.unionByName, resolved, pointers)


def _hex_id(digest: Column | str) -> Column:
    return lower(F.hex(digest))
