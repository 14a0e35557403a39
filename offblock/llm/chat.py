"""Reply trees turned into training conversations, using only built-in functions.

``replies`` has a row per message with ``conv_id``, ``message_id``, ``parent_id`` and ``score``.
Paths are found on those narrow rows by self-joins that double their reach each time, so a thread of
a thousand turns takes ten of them. Texts are joined in only for the paths that are chosen.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    nanvl,
    nullif,
    nvl2,
    octet_length,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    stack,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from offblock.llm.expressions import slice_bytes, let, null_to_empty, span
from offblock.workspace import Store, checkpoint, scratch

TURN_START = "<turn>"
TEXT_START = "<says>"
TURN_END = "</turn>\n"
_MARKER_SUFFIX_PATTERN = r"(\\*+(?:/?turn|says)>)"
_MESSAGE_KEYS = ["conv_id", "message_id"]


def escape_markers(text: Column) -> Column:
    """Put a backslash into every marker, and one more into every marker that already has some."""
    return regexp_replace(text, f"<{_MARKER_SUFFIX_PATTERN}", r"<\\$1")


def unescape_markers(text: Column) -> Column:
    """The inverse of ``escape``."""
    return regexp_replace(text, rf"<\\{_MARKER_SUFFIX_PATTERN}", "<$1")


def build_reply_chains(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``replies`` and ``messages`` of logs in which each row answers the one before it.

    Rows follow ``turn``, with null last, then role and text. Repeated rows and repeated turns all
    stay. A null role or text is empty, and a row without ``conv_id`` belongs to no conversation.
    """
    rows = turns.filter(isnotnull("conv_id")).select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty().alias("text"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    messages = rows.withColumn("message_id", row_number().over(in_order).cast("bigint"))
    numbers = explode(sequence(lit(1), "count")).alias("message_id")
    replies = rows.groupBy("conv_id").count().select("conv_id", numbers)
    parent = nullif(col("message_id") - 1, lit(0))
    return replies.withColumns({"parent_id": parent, "score": lit(0.0)}), messages


def _build_jump_tables(nodes: DataFrame, store: Store) -> list[DataFrame]:
    """Table k leads from a message to its ancestor 2^k levels up, with the score ``gained``."""

    def follow(first: DataFrame, then: DataFrame) -> DataFrame:
        onward = then.toDF("conv_id", "ancestor", "further", "more")
        return first.join(onward, ["conv_id", "ancestor"]).select(
            *_MESSAGE_KEYS,
            col("further").alias("ancestor"),
            (col("gained") + col("more")).alias("gained"),
        )

    (most_messages,) = nodes.groupBy("conv_id").count().agg(F.max("count")).first()
    claimed = nodes.select(*_MESSAGE_KEYS, "parent_id", lit(0.0)).toDF(
        *_MESSAGE_KEYS, "ancestor", "gained"
    )
    jumps = follow(claimed, nodes.select(*_MESSAGE_KEYS, "message_id", "score"))
    tables = []
    # Only a cycle of replies has jumps as long as its whole conversation.
    while (
        2 ** len(tables) < (most_messages or 0)
        and not (jumps := store(jumps)).isEmpty()
    ):
        tables.append(jumps)
        jumps = follow(jumps, jumps)
    return tables


def _compute_path_stats(nodes: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """The ``n_turns`` and mean ``score`` of the path from every ``leaf_id`` up to its root."""
    answered = nodes.select("conv_id", col("parent_id").alias("message_id"))
    paths = nodes.join(answered, _MESSAGE_KEYS, "anti").select(
        *_MESSAGE_KEYS,
        col("message_id").alias("leaf_id"),
        lit(1).cast("bigint").alias("n_turns"),
        "score",
    )
    for level, jumps in reversed(list(enumerate(tables))):
        paths = paths.join(jumps, _MESSAGE_KEYS, "left").select(
            "conv_id",
            coalesce("ancestor", "message_id").alias("message_id"),
            "leaf_id",
            (col("n_turns") + nvl2("ancestor", lit(2**level), lit(0))).alias("n_turns"),
            (col("score") + zeroifnull("gained")).alias("score"),
        )
    rooted = paths.join(tables[0], _MESSAGE_KEYS, "anti") if tables else paths
    mean = (col("score") / col("n_turns")).alias("score")
    return rooted.select("conv_id", "leaf_id", "n_turns", mean)


def select_best_branches(replies: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the ``branches`` best root-to-leaf paths of each conversation.

    Returns ``conv_id``, ``branch`` (1 is best), its ``score``, ``message_id`` and ``position``
    from 0. Paths rank by the mean score of their messages, then longer first, then by leaf id.

    A null or NaN score is 0. A message whose parent is null, missing or itself is a root. Rows
    without ``conv_id`` or ``message_id``, and replies that lead into a cycle, are on no path. Rows
    that repeat an id are one message, with their least parent and best score. Other columns are
    ignored, and an empty table gives an empty result.
    """
    parent = F.min(nullif("parent_id", "message_id")).alias("parent_id")
    score = F.max(zeroifnull(nanvl(col("score").cast("double"), lit(0.0)))).alias(
        "score"
    )
    identified = replies.filter(isnotnull("conv_id") & isnotnull("message_id"))
    by_merit = Window.partitionBy("conv_id").orderBy(
        desc("score"), desc("n_turns"), "leaf_id"
    )
    branch = ["conv_id", "branch", "score"]
    with scratch(replies.sparkSession) as store:
        nodes = store(identified.groupBy(_MESSAGE_KEYS).agg(parent, score))
        tables = _build_jump_tables(nodes, store)
        ranked = _compute_path_stats(nodes, tables).withColumn(
            "branch", row_number().over(by_merit)
        )
        steps = ranked.filter(col("branch") <= branches).select(
            *branch,
            col("leaf_id").alias("message_id"),
            (col("n_turns") - 1).alias("position"),
        )
        for level, jumps in reversed(list(enumerate(tables))):
            both = stack(
                lit(2), "message_id", "position", "ancestor", col("position") - 2**level
            ).alias("message_id", "position")
            steps = steps.join(jumps, _MESSAGE_KEYS, "left").select(*branch, both)
            steps = steps.filter(isnotnull("message_id"))
        return checkpoint(steps)


def format_branches(
    steps: DataFrame, messages: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Each path of ``best_branches`` as one row: ``conv_id``, ``branch``, ``score`` and two more.

    ``formatted`` has ``<turn>role<says>text</turn>`` and a line break for each turn, with role and
    text escaped. ``loss_spans`` are the spans of its UTF-8 bytes that ``trained_role`` said.

    ``messages`` gives ``role`` and ``text`` by ``conv_id`` and ``message_id``; its other columns
    are ignored. Null or missing ones are empty, none is cut however long, and of rows that repeat
    an id the least by role and text counts.
    """
    # Unlike a join, this leaves texts where they are if they are partitioned by conversation.
    step = struct("branch", "score", "position").alias("step")
    both = messages.select(
        *_MESSAGE_KEYS, struct("role", "text").alias("said")
    ).unionByName(
        steps.repartition("conv_id").select(*_MESSAGE_KEYS, step),
        allowMissingColumns=True,
    )
    said = F.min("said").alias("said")
    on = collect_list("step").alias("on")
    met = both.groupBy(_MESSAGE_KEYS).agg(said, on)
    turns = met.select("conv_id", inline("on"), "said.*").withColumn(
        "text", escape_markers(null_to_empty())
    )
    role = escape_markers(null_to_empty("role"))
    turns = turns.withColumn(
        "rendered",
        concat(lit(TURN_START), role, lit(TEXT_START), "text", lit(TURN_END)),
    )
    so_far = Window.partitionBy("conv_id", "branch").orderBy("position")
    text_end = F.sum(octet_length("rendered")).over(so_far) - len(TURN_END)
    turns = turns.withColumn(
        "loss_bytes", when(col("role") == trained_role, octet_length("text"))
    ).withColumn("text_end", text_end)
    loss = span(col("text_end") - col("loss_bytes"), col("text_end")).alias("loss")
    in_order = sort_array(collect_list(struct("position", "rendered", loss))).alias(
        "turns"
    )
    conversations = turns.groupBy("conv_id", "branch", "score").agg(in_order)
    return conversations.select(
        "conv_id",
        "branch",
        "score",
        concat_ws("", "turns.rendered").alias("formatted"),
        F.filter("turns.loss", lambda one: one["start"].isNotNull()).alias(
            "loss_spans"
        ),
    )


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """``format_branches`` for logs of ``conv_id``, ``turn``, ``role`` and ``text``.

    See ``thread_turns`` for the order of rows, and for nulls and repeats.
    """
    replies, messages = build_reply_chains(turns)
    return format_branches(select_best_branches(replies), messages, trained_role)


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of every turn of a formatted conversation, unescaped."""

    def parse(turn: Column) -> Column:
        role = substr(substring_index(turn, TEXT_START, 1), lit(len(TURN_START) + 1))
        text = substring_index(turn, TEXT_START, -1)
        return struct(
            unescape_markers(role).alias("role"), unescape_markers(text).alias("text")
        )

    return transform(array_remove(split(formatted, TURN_END), ""), parse)


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped."""

    def gather(data: Column) -> Column:
        texts = transform(
            loss_spans,
            lambda one: unescape_markers(slice_bytes(data, one).cast("string")),
        )
        return concat_ws("", texts)

    return let(formatted.cast("binary"), gather)


def audit_formatted(conversations: DataFrame) -> DataFrame:
    """Counts and digests of the turns and masked text that can be read back from each row."""
    turns = parse_turns(col("formatted")).alias("turns")
    loss = masked_text(col("formatted"), col("loss_spans")).alias("loss")
    lines = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    return conversations.select("conv_id", "formatted", turns, loss).select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )
