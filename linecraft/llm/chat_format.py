"""Chat turns as token ids with a loss mask, assembled from separately encoded segments.

A turn is written ``<|im_start|>role<|im_sep|>text<|im_end|>``. The three marks are reserved ids just past the
vocabulary and are spliced between the encoded role and text, so no text can ever produce one. Where a text contains
something that looks like a mark, ``<|`` is written ``<\\|`` (and ``<\\|`` as ``<\\\\|``, and so on), which reading
undoes: the formatted text stays unambiguous as plain text too.

Turns are formatted where they lie; a conversation is its turns' ids in order, so a conversation of any length costs
no shuffle and is never gathered.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.llm.columns import field, strings, text_chunks
from linecraft.llm.tokenizer import encoder, read_spec

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_MARK = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """Leaves no ``<|`` in the text; undone by ``unescape``."""
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def assemble(roles: list[str], texts: list[str], enc, learn_role: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flat token ids, loss mask and turn offsets of a run of turns.

    The mask is the running sum of +1 where a learned text begins and -1 where it ends.
    """
    first = enc.n_vocab
    segments, lengths = [], np.zeros((len(texts), 5), np.int64)
    for i, (role, text) in enumerate(zip(roles, texts)):
        head, body = enc.encode_ordinary(escape(role)), enc.encode_to_numpy(escape(text), disallowed_special=())
        segments += [[first], head, [first + 1], body, [first + 2]]
        lengths[i] = 1, len(head), 1, len(body), 1
    ends = np.cumsum(lengths.ravel()).reshape(-1, 5)
    total = int(ends[-1, -1]) if len(texts) else 0
    ids = np.concatenate([np.asarray(s, np.int32) for s in segments]) if segments else np.zeros(0, np.int32)
    step = np.zeros(total + 1, np.int64)
    learned = np.array([r == learn_role for r in roles], bool)
    np.add.at(step, ends[learned, 2], 1)
    np.add.at(step, ends[learned, 3], -1)
    return ids, np.cumsum(step)[:total] > 0, np.concatenate([[0], ends[:, -1]]).astype(np.int32)


def format_turns(turns: DataFrame, tokenizer_path: str, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text", learn_role: str = "assistant") -> DataFrame:
    """One row per turn: conversation id, turn, ``ids`` (array of int) and ``loss`` (array of boolean).

    The loss mask covers exactly the text tokens of turns by ``learn_role``. Null roles and texts are empty strings;
    repeated turns stay repeated; an empty table gives an empty result; other columns are not read.
    """
    spec = read_spec(tokenizer_path)

    def run(batches):
        enc = encoder(spec)
        for part, texts in text_chunks(batches):
            ids, loss, offsets = assemble(strings(part.column(2)), texts, enc, learn_role)
            offsets = pa.array(offsets, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(loss, pa.bool_()))], names=[conv_col, turn_col, "ids", "loss"])

    schema = T.StructType([field(turns, conv_col), field(turns, turn_col),
                           T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("loss", T.ArrayType(T.BooleanType()))])
    return turns.select(conv_col, turn_col, role_col, text_col).mapInArrow(run, schema)


def read_turns(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Reads formatted turns back from their ids: role, text, the text under the loss mask, and formatted length."""
    spec = read_spec(tokenizer_path)
    keys = formatted.columns[:2]

    def run(batches):
        enc = encoder(spec)
        first = enc.n_vocab
        marks = len(START) + len(SEPARATOR) + len(END)
        for batch in batches:
            roles, texts, learned, chars = [], [], [], []
            flat, mask = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy(zero_copy_only=False)
            offsets = np.concatenate([[0], np.cumsum(batch.column(2).value_lengths().to_numpy())]).astype(int)
            for a, b in zip(offsets[:-1], offsets[1:]):
                ids, loss = flat[a:b], mask[a:b]
                middle = int(np.flatnonzero(ids == first + 1)[0])
                head, body = enc.decode(ids[1:middle].tolist()), enc.decode(ids[middle + 1:-1].tolist())
                roles.append(unescape(head))
                texts.append(unescape(body))
                learned.append(unescape(enc.decode(ids[loss].tolist())) if loss.any() else "")
                chars.append(len(head) + len(body) + marks)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(roles, pa.string()), pa.array(texts, pa.string()),
                 pa.array(learned, pa.string()), pa.array(chars, pa.int64())],
                names=[*keys, "role", "text", "learned_text", "formatted_chars"])

    schema = T.StructType([*formatted.schema.fields[:2], *(T.StructField(n, T.StringType()) for n in
                                                           ("role", "text", "learned_text")),
                           T.StructField("formatted_chars", T.LongType())])
    return formatted.mapInArrow(run, schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``read_turns`` output: turn count, digests and lengths.

    ``turns_sha256`` covers role, newline, text, newline of every turn in order; ``loss_sha256`` and ``loss_chars``
    the text under the loss mask. Turns stream through the hashes in sorted order, so the longest conversation needs
    no more memory than its longest turn. Equal turn numbers are ordered by role and text.
    """
    conv, turn = turns.columns[:2]
    names = [conv, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = T.StructType([turns.schema[conv], T.StructField("n_turns", T.LongType()),
                           T.StructField("turns_sha256", T.StringType()), T.StructField("loss_chars", T.LongType()),
                           T.StructField("loss_sha256", T.StringType()), T.StructField("formatted_chars", T.LongType())])
    kind = turns.schema[conv].dataType

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        current, state = None, None
        for batch in batches:
            done = []
            for key, role, text, learned, chars in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4, 5))):
                if state is None or key != current:
                    if state is not None:
                        done.append(finish(current, state))
                    current, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += chars
            yield pack(done, to_arrow_type(kind))
        if state is not None:
            yield pack([finish(current, state)], to_arrow_type(kind))

    def finish(key, state):
        n, whole, chars, learned, formatted = state
        return key, n, whole.hexdigest(), chars, learned.hexdigest(), formatted

    def pack(rows, key_type):
        types = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = list(zip(*rows)) or [[]] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    ordered = turns.repartition(F.col(conv)).sortWithinPartitions(conv, turn, "role", "text")
    return ordered.mapInArrow(run, schema)
