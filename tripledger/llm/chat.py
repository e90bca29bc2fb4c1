"""Apply a chat template at the token level to produce token ids and a loss mask.

Each turn's text is tokenized separately and inserted between reserved ids above the tokenizer's vocabulary. Input
text therefore cannot produce a turn marker, and no token crosses a mask boundary. Control strings in the text are
also escaped, so the rendered text is as unambiguous as the ids.
"""

import hashlib
import itertools
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from os import PathLike
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    batch_by_size,
)
from tripledger.llm.tasks import prepare_session, to_valid_text
from tripledger.llm.vocabulary import JsonEncoder, PieceEncoder, BroadcastTokenizer
from tripledger.operators.hot_keys import join_lookup
from tripledger.scratch import materialize

_PART_COLUMNS = ("conv_id", "part", "n_parts")
_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_BATCH_BYTES = 1 << 19
_FORMATTED_SCHEMA = (
    "n_turns long, input_ids array<int>, loss_mask array<boolean>, text string"
)
_DECODED_SCHEMA = "turns array<struct<role: string, text: string, loss_text: string>>, formatted_chars long"
_TURNS_ARROW_TYPE = pa.list_(
    pa.struct({"role": pa.string(), "text": pa.string(), "loss_text": pa.string()})
)
_DIGESTS_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """The special-token markers of a chat format. Their ids follow the tokenizer's last id, in ``markers`` order."""

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    """The opening and closing turn markers for each role."""
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[END]")
    """Fallback markers for unlisted roles: the first two wrap the role name and the third closes the turn."""
    trained_roles: tuple[str, ...] = ("assistant",)
    """Roles whose turn text and closing marker are included in the loss."""

    def __post_init__(self):
        openers = [
            self.begin,
            self.other_role[0],
            *(opener for opener, _ in self.roles.values()),
        ]
        if len(set(openers)) < len(openers):
            raise ValueError("every role needs an opening marker of its own")

    @property
    def markers(self) -> list[str]:
        """The distinct markers, in token id order."""
        return list(
            dict.fromkeys(
                [self.begin, *itertools.chain(*self.roles.values()), *self.other_role]
            )
        )


class ControlStringEscaper:
    """Escapes control strings, including already escaped ones, by adding a backslash after the first character."""

    def __init__(self, control_strings: list[str]):
        reserved_chars = {"\\", *(control[:1] for control in control_strings)}
        if any(
            len(control) < 2 or reserved_chars & set(control[1:])
            for control in control_strings
        ):
            raise ValueError(
                "control strings must not hold a backslash, or the first character of any of them"
            )
        parts = [
            (re.escape(control[0]), re.escape(control[1:]))
            for control in control_strings
        ]
        self._plain = re.compile(
            "|".join(rf"{first}(?=\\*+{rest})" for first, rest in parts)
        )
        self._broken = re.compile(
            "|".join(rf"{first}\\(?=\\*+{rest})" for first, rest in parts)
        )

    def escape(self, text: str) -> str:
        """Escape every control string in the text."""
        return self._plain.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` to restore the original text."""
        return self._broken.sub(lambda match: match[0][0], text)


def format_conversations(
    turns_df: DataFrame,
    tokenizer: str | PathLike,
    template: ChatTemplate = ChatTemplate(),
    *,
    max_turns: int = 2048,
    max_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize rows of ``conv_id``, ``turn``, ``role`` and ``text`` and apply the chat template.

    Output columns: ``conv_id``, zero-based ``part``, ``n_parts``, ``n_turns``, ``input_ids``, ``loss_mask`` and the
    rendered ``text``. Each row is limited to ``max_turns`` turns and ``max_bytes`` of text, so no task collects an
    unbounded conversation. Turns are never split, so an oversized turn gets its own row.

    Every input row counts as a turn, including duplicates. Turns are sorted by ``turn`` (nulls last), then role and
    text. A null text or role is treated as empty, and rows with a null ``conv_id`` form a single conversation.
    """
    if min(max_turns, max_bytes) < 1:
        raise ValueError("a row must have room for a turn")
    broadcast_tokenizer = BroadcastTokenizer(turns_df.sparkSession, tokenizer)
    text_cols = [to_valid_text(name).alias(name) for name in ("role", "text")]
    df = turns_df.select(
        "conv_id", F.isnull("turn").alias("unnumbered"), "turn", *text_cols
    )
    df = _assign_parts(df, max_turns, max_bytes)
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns")
    parts_df = df.groupBy(*_PART_COLUMNS).agg(
        sorted_turns, F.sum(F.octet_length("text") + 1).alias("bytes")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _ChatCodec(template, broadcast_tokenizer.encoder())
        for chunk in (
            batch[span]
            for batch in batches
            for span in batch_by_size(batch["bytes"].to_numpy(), _BATCH_BYTES)
        ):
            yield pa.record_batch(
                {name: chunk[name] for name in _PART_COLUMNS}
                | codec.assemble(chunk["turns"])
            )

    return parts_df.mapInArrow(
        encode_batches,
        f"{parts_df.select(*_PART_COLUMNS).schema.toDDL()}, {_FORMATTED_SCHEMA}",
    )


def decode_conversations(
    formatted_df: DataFrame,
    tokenizer: str | PathLike,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode formatted rows using only their token ids and loss masks. This is lossless with a byte-level tokenizer.

    Output columns: ``conv_id``, ``part``, ``n_parts``, ``turns`` and ``formatted_chars`` (the rendered text length).
    Each turn has a ``role``, ``text`` and ``loss_text`` (the text included in the loss).
    """
    broadcast_tokenizer = BroadcastTokenizer(formatted_df.sparkSession, tokenizer)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _ChatCodec(template, broadcast_tokenizer.encoder())
        for batch in batches:
            for span in batch_by_size(
                batch["input_ids"].value_lengths().to_numpy(), _BATCH_BYTES
            ):
                chunk = batch[span]
                turns, char_counts = zip(
                    *map(codec.read, chunk["input_ids"], chunk["loss_mask"])
                )
                decoded = {
                    "turns": pa.array(turns, _TURNS_ARROW_TYPE),
                    "formatted_chars": list(char_counts),
                }
                yield pa.record_batch(
                    {name: chunk[name] for name in _PART_COLUMNS} | decoded
                )

    schema = f"{formatted_df.select(*_PART_COLUMNS).schema.toDDL()}, {_DECODED_SCHEMA}"
    return formatted_df.select(*_PART_COLUMNS, "input_ids", "loss_mask").mapInArrow(
        decode_batches, schema
    )


def digest_conversations(decoded_df: DataFrame) -> DataFrame:
    """Compute control totals per decoded conversation, for reconciling formatted data with its source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the text included in the loss. Single-part conversations are hashed before the shuffle. Hashing is
    sequential, so the parts of a longer conversation are streamed through one task in order.
    """
    prepare_session(decoded_df.sparkSession)
    transcript = F.array_join(
        F.transform(
            "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
        ),
        "",
    )
    loss_text = F.array_join("turns.loss_text", "")
    is_single_part = F.col("n_parts") == 1
    parts_df = decoded_df.select(
        *_PART_COLUMNS,
        F.size("turns").alias("n_turns"),
        F.when(is_single_part, F.sha2(transcript, 256))
        .otherwise(transcript)
        .alias("transcript"),
        F.length(loss_text).alias("loss_chars"),
        F.when(is_single_part, F.sha2(loss_text, 256))
        .otherwise(loss_text)
        .alias("loss"),
        "formatted_chars",
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(
        _digest, f"{decoded_df.select('conv_id').schema.toDDL()}, {_DIGESTS_SCHEMA}"
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is None:
        return
    chunks = (
        batch[i : i + 256]
        for batch in itertools.chain([first], batches)
        for i in range(0, len(batch), 256)
    )
    parts = (part for chunk in chunks for part in chunk.to_pylist())
    totals = (
        (key, _compute_control_totals(group))
        for key, group in itertools.groupby(parts, lambda part: part["conv_id"])
    )
    while totals_batch := list(itertools.islice(totals, 4096)):
        keys, rows = zip(*totals_batch)
        yield pa.RecordBatch.from_pylist(list(rows)).add_column(
            0, "conv_id", pa.array(keys, first["conv_id"].type)
        )


def _compute_control_totals(parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        turns_hash.update(part["transcript"].encode())
        loss_hash.update(part["loss"].encode())
        n_turns += part["n_turns"]
        loss_chars += part["loss_chars"]
        formatted_chars += part["formatted_chars"]
    is_prehashed = part["n_parts"] == 1
    return {
        "n_turns": n_turns,
        "turns_sha256": part["transcript"] if is_prehashed else turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": part["loss"] if is_prehashed else loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def _assign_parts(turns_df: DataFrame, max_turns: int, max_bytes: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Oversized conversations are sorted across tasks and numbered with prefix sums."""
    text_bytes = F.octet_length("text")
    turn_limit = F.when(
        F.sum(text_bytes) > max_bytes,
        F.greatest(F.floor(max_bytes / F.max(text_bytes)), F.lit(1)),
    )
    aggs = F.count("*").alias("count"), F.least(turn_limit, F.lit(max_turns)).alias(
        "per_part"
    )
    oversized_df = materialize(
        turns_df.groupBy("conv_id").agg(*aggs).filter("count > per_part")
    )
    single_part_cols = {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
    if oversized_df.isEmpty():
        return turns_df.withColumns(single_part_cols)
    short_df, long_df = (
        join_lookup(turns_df, oversized_df, ["conv_id"], how)
        for how in ("left_anti", "inner")
    )
    # A materialized row id breaks ties between duplicate rows, so the sort can spread them across partitions.
    numbered_df = materialize(
        long_df.withColumn("row", F.monotonically_increasing_id())
    )
    sorted_df = numbered_df.orderBy("conv_id", *_TURN_ORDER, "row")
    sorted_df = materialize(
        sorted_df.withColumns(
            {"run": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
        )
    )
    counts_df = sorted_df.groupBy("conv_id", "run").agg(
        F.count("*").alias("turns"), F.max("row").alias("last")
    )
    shift = (
        F.sum("turns").over(Window.partitionBy("conv_id").orderBy("run"))
        - 1
        - F.col("last")
    )
    joined_df = join_lookup(
        sorted_df,
        counts_df.select("conv_id", "run", shift.alias("shift")),
        ["conv_id", "run"],
        "inner",
    )
    part = F.expr("(`row` + shift) DIV per_part").alias("part")
    n_parts = F.ceil(F.col("count") / F.col("per_part")).alias("n_parts")
    return short_df.withColumns(single_part_cols).unionByName(
        joined_df.select(*turns_df.columns, part, n_parts)
    )


class _Segment(NamedTuple):
    """Per-turn start offsets and lengths in the token pool for one segment of a turn, such as its text."""

    starts: np.ndarray | int
    lengths: np.ndarray | int


class _ChatCodec:
    """Converts between turns and token ids for a given template and tokenizer."""

    def __init__(self, template: ChatTemplate, encoder: JsonEncoder | PieceEncoder):
        self._template = template
        self._encoder = encoder
        self._markers = template.markers
        self._escaping = ControlStringEscaper(
            [*self._markers, *encoder.special_strings]
        )
        self._role_of = {opener: role for role, (opener, _) in template.roles.items()}

    def assemble(self, conversations: pa.ListArray) -> dict[str, pa.Array]:
        """Encode lists of turns into the ``n_turns``, ``input_ids``, ``loss_mask`` and ``text`` columns."""
        template = self._template
        turns = conversations.flatten()
        offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
        roles = turns.field("role").to_pylist()
        role_names = [
            "" if role in template.roles else self._escaping.escape(role)
            for role in roles
        ]
        texts = [
            self._escaping.escape(text) for text in turns.field("text").to_pylist()
        ]
        turn_markers = [template.roles.get(role, template.other_role) for role in roles]
        openers, closers = np.array(
            [
                [self._markers.index(markers[i]) for markers in turn_markers]
                for i in (0, -1)
            ]
        )

        encoded = self._encoder.encode(pa.array(role_names + texts, pa.string()))
        token_pool = np.concatenate(
            [self._encoder.size + np.arange(len(self._markers)), encoded.ids],
            dtype=np.int32,
        )
        starts = np.split(len(self._markers) + encoded.bounds[:-1], 2)
        lengths = np.split(np.diff(encoded.bounds), 2)
        segments = [
            _Segment(
                self._markers.index(template.begin),
                np.isin(np.arange(len(roles)), offsets),
            ),
            _Segment(openers, 1),
            _Segment(starts[0], lengths[0]),
            _Segment(
                self._markers.index(template.other_role[1]),
                np.array([len(markers) > 2 for markers in turn_markers]),
            ),
            _Segment(starts[1], lengths[1]),
            _Segment(closers, 1),
        ]
        starts, lengths = (
            np.stack(np.broadcast_arrays(*arrays), axis=1) for arrays in zip(*segments)
        )
        ends = np.cumsum(lengths).reshape(lengths.shape)

        is_trained = np.array([role in template.trained_roles for role in roles])
        mask_deltas = np.zeros(ends[-1, -1] + 1, np.int8)
        mask_deltas[ends[is_trained, -3]], mask_deltas[ends[is_trained, -1]] = 1, -1
        token_offsets = np.append(0, ends[:, -1])[offsets]
        rendered = [
            "".join([opener, name, *separator, text, closer])
            for (opener, *separator, closer), name, text in zip(
                turn_markers, role_names, texts
            )
        ]
        return {
            "n_turns": pa.array(np.diff(offsets)),
            "input_ids": to_list_array(
                token_pool[concat_ranges(starts.ravel(), lengths.ravel())],
                token_offsets,
            ),
            "loss_mask": to_list_array(
                np.cumsum(mask_deltas[:-1], dtype=np.int8).view(bool), token_offsets
            ),
            "text": pa.array(
                [
                    template.begin + "".join(rendered[a:b])
                    for a, b in itertools.pairwise(offsets.tolist())
                ]
            ),
        }

    def read(
        self, input_ids: pa.ListScalar, loss_mask: pa.ListScalar
    ) -> tuple[list[dict[str, str]], int]:
        """Decode token ids and return the turns and the length of the rendered text."""
        ids = input_ids.values.to_numpy()
        mask = loss_mask.values.to_numpy(zero_copy_only=False)
        marker_positions = [
            *np.flatnonzero(ids >= self._encoder.size).tolist(),
            len(ids),
        ]
        markers = [
            self._markers[ids[pos] - self._encoder.size]
            for pos in marker_positions[:-1]
        ]
        spans = [
            slice(pos + 1, next_pos)
            for pos, next_pos in itertools.pairwise(marker_positions)
        ]
        texts = [self._encoder.decode(ids[span].tolist()) for span in spans]

        turns = []
        i = 1
        unescape = self._escaping.unescape
        while i < len(markers):
            role = self._role_of.get(markers[i])
            if role is None:
                role, i = unescape(texts[i]), i + 1
            turn_mask = mask[spans[i]]
            loss_text = (
                texts[i]
                if turn_mask.all()
                else self._encoder.decode(ids[spans[i]][turn_mask].tolist())
            )
            turns.append(
                {
                    "role": role,
                    "text": unescape(texts[i]),
                    "loss_text": unescape(loss_text),
                }
            )
            i += 2
        return turns, sum(map(len, markers + texts))
