"""Format reply trees as training conversations with a loss mask, using only Spark expressions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    isnull,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from voltape.llm.corpus import let
from voltape.llm.reply_trees import best_paths
from voltape.operators import running
from voltape.operators.groups import Ordering, find_skewed_groups, join_groups
from voltape.workspace.scratch import materialize

_MESSAGE_KEY = ["conv_id", "message_id"]
_BRANCH_COLUMNS = ["conv_id", "branch", "branch_score"]
_CHUNK_SIZE = 1024
_TIE_BREAKING_CHARACTERS = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as ``begin``, role, ``divider``, text, ``end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each marker or ``reserved`` string. Escaped content cannot be mistaken for a
    special token, and removing the added backslashes restores the original.
    """

    begin: str = "<|im_start|>"
    divider: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "<unk>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"

    def __post_init__(self):
        for token in self._controls():
            if len(token) < 2 or "\\" in token:
                raise ValueError(
                    f"{token!r} needs two characters or more, and no backslash"
                )
            if any(
                marker[0] in token[1:]
                for marker in (self.begin, self.divider, self.end)
            ):
                raise ValueError(f"a marker could begin in the middle of {token!r}")

    def escape(self, content: Column | str) -> Column:
        """Escape special tokens and backslashes. Null becomes an empty string."""
        token_pattern = "|".join(map(re.escape, self._controls()))
        return regexp_replace(
            coalesce(content, lit("")), rf"(?s)\\|(?={token_pattern}).", r"$0\\"
        )

    def unescape(self, content: Column) -> Column:
        return regexp_replace(content, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation into an array of unescaped (role, text) structs."""

        def parse_turn(turn: Column) -> Column:
            header = substring_index(turn, self.divider, 1)
            return struct(
                self.unescape(substr(header, lit(len(self.begin) + 1))).alias("role"),
                self.unescape(substring_index(turn, self.divider, -1)).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def masked_text(self, formatted: Column | str, spans: Column | str) -> Column:
        """Concatenate the unescaped text of all loss mask spans, without a separator.

        Indexing by code point scans from the start of a string, so spans are extracted from
        short chunks.
        """

        def extract_span(span: Column, chunks: Column) -> Column:
            offset = span["start"] % _CHUNK_SIZE
            first_chunk = floor(span["start"] / _CHUNK_SIZE) + 1
            n_chunks = ceil((offset + span["length"]) / _CHUNK_SIZE)
            chunk_text = array_join(
                F.slice(chunks, first_chunk.cast("int"), n_chunks.cast("int")), ""
            )
            return self.unescape(substr(chunk_text, offset + 1, span["length"]))

        return let(
            regexp_extract_all(formatted, lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0),
            lambda chunks: array_join(
                transform(spans, lambda span: extract_span(span, chunks)), ""
            ),
        )

    def _controls(self) -> tuple[str, ...]:
        return self.begin, self.divider, self.end, *self.reserved


def format_conversations(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), n_branches: int = 1
) -> DataFrame:
    """Format each of a reply tree's top ``n_branches`` paths as a conversation.

    ``messages`` has conv_id, message_id, parent_id, score, role and text; other columns are
    ignored. See ``best_paths`` for the ranking. The result has conv_id, branch, branch_score,
    n_turns, ``formatted`` and ``loss_spans``: the zero-based start and length, in code points, of
    each text from the trained role. Each path becomes one string, so it must fit in a single row.

    Null roles and texts become empty strings, and null ids are treated as ordinary ids. Duplicate
    message ids are resolved by taking the minimum (parent_id, score) and minimum (role, text).
    """
    edge = F.min(struct("parent_id", "score")).alias("link")
    edges = materialize(
        messages.groupBy(_MESSAGE_KEY).agg(edge).select(*_MESSAGE_KEY, "link.*")
    )
    return _format_turns(
        _join_message_content(best_paths(edges, n_branches), messages), template
    )


def format_transcripts(
    transcripts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format linear transcripts (conv_id, turn, role, text) as ``format_conversations`` does.

    All rows are kept, including duplicates. Ties on turn are broken by role, text prefix and then
    content hash, which avoids shuffling full texts for the sort. Nulls sort last.
    """
    messages = transcripts.select("conv_id", "turn", "role", "text")
    messages = messages.withColumn(
        "content_id", xxhash64("role", isnull("role"), "text")
    )
    text_prefix = left("text", lit(_TIE_BREAKING_CHARACTERS))
    numbered = running.with_running_columns(
        messages.withColumn("text", text_prefix),
        Ordering(["conv_id"], ["turn", "role", "text", "content_id"]),
        {"message_id": running.row_number()},
    )
    id_mapping = materialize(numbered.select(*_MESSAGE_KEY, "content_id"))
    parent_id = when(col("message_id") > 1, col("message_id") - 1)
    paths = best_paths(
        id_mapping.withColumns({"parent_id": parent_id, "score": lit(0.0)})
    )
    keyed_by_content = (
        df.withColumn("message_id", col("content_id"))
        for df in (join_groups(paths, id_mapping, _MESSAGE_KEY), messages)
    )
    return _format_turns(_join_message_content(*keyed_by_content), template)


def _join_message_content(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """Attach role and text to each turn of the paths, partitioned by conversation.

    Texts are shuffled only once, except in skewed conversations. Those are first deduplicated
    by message and filtered to the selected paths, so that no task receives an entire large tree.
    """
    content = messages.select(*_MESSAGE_KEY, struct("role", "text").alias("said"))
    if skewed_groups := find_skewed_groups(content, ["conv_id"]):
        skewed = join_groups(content, skewed_groups.keys, ["conv_id"], "left_semi")
        deduplicated = skewed.groupBy(_MESSAGE_KEY).agg(F.min("said").alias("said"))
        non_skewed = join_groups(content, skewed_groups.keys, ["conv_id"], "left_anti")
        content = non_skewed.unionByName(
            join_groups(deduplicated, paths, _MESSAGE_KEY, "left_semi")
        )
    return (
        paths.unionByName(content, allowMissingColumns=True)
        .repartition("conv_id")
        .withColumn("said", F.min("said").over(Window.partitionBy(_MESSAGE_KEY)))
        .filter(col("position").isNotNull())
        .select(*_BRANCH_COLUMNS, "position", "said.*")
    )


def _format_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = concat(lit(template.begin), template.escape("role"), lit(template.divider))
    formatted_turn = concat("head", "body", lit(template.end))
    length = F.length("body")
    window = Window.partitionBy("conv_id", "branch").orderBy("position")
    start = (
        F.sum(F.length(formatted_turn)).over(window) - len(template.end) - length
    ).cast("int")
    is_trained_role = col("role") == template.trained_role
    span = when(is_trained_role, struct(start.alias("start"), length.alias("length")))
    return (
        turns.withColumns({"head": header, "body": template.escape("text")})
        .withColumns({"written": formatted_turn, "span": span})
        .groupBy(_BRANCH_COLUMNS)
        .agg(
            sort_array(collect_list(struct("position", "written", "span"))).alias(
                "turns"
            )
        )
        .select(
            *_BRANCH_COLUMNS,
            size("turns").cast("long").alias("n_turns"),
            array_join("turns.written", "").alias("formatted"),
            array_compact("turns.span").alias("loss_spans"),
        )
    )
