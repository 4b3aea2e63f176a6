"""Training examples from pairs of conversations of which one was preferred."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.tokens import Encoder, encoder

Turn = tuple[str, str]


def common_turns(chosen: list[Turn], rejected: list[Turn]) -> int:
    """How many turns both conversations begin with, before the first that differs."""
    same = 0
    for a, b in zip(chosen, rejected):
        if a != b:
            break
        same += 1
    return same


def render(turns: list[Turn], encode: Encoder, end_id: int) -> tuple[list[int], list[int]]:
    """Ids of some turns, and a mask with 1 where the model is to learn: what the assistant says
    and the id that ends its turn. Headers and all other turns have 0."""
    ids: list[int] = []
    mask: list[int] = []
    for role, text in turns:
        for part, closing, learned in ((f"{role}:\n", [], False), (text, [end_id], role == "assistant")):
            new = [*np.frombuffer(encode(part), "<u4").tolist(), *closing]
            ids += new
            mask += [int(learned)] * len(new)
    return ids, mask


def format_preferences(pairs: DataFrame, spec: str, end_id: int = 0) -> DataFrame:
    """Format each pair as one prompt and two masked completions.

    ``pairs`` has ``pair_id``, ``chosen`` and ``rejected``, arrays of turns with ``role`` and
    ``text``. Returns ``pair_id``, ``prompt_turns`` (how many turns both share from the start),
    ``prompt_ids``, and ids and mask of the rest of each conversation. Null roles, texts and
    conversations count as empty, null turns are left out. If the conversations are equal, all
    turns are prompt and both completions empty; if they share no turn, the prompt is empty.
    """
    ints = pa.list_(pa.int32())
    names = ("prompt_ids", "chosen_ids", "chosen_mask", "rejected_ids", "rejected_mask")

    def turns(conversation) -> list[Turn]:
        return [(t["role"] or "", t["text"] or "") for t in conversation or () if t]

    def format_all(chosen: pa.Array, rejected: pa.Array) -> pa.Array:
        encode, rows = encoder(spec), []
        for pair in zip(chosen.to_pylist(), rejected.to_pylist()):
            good, bad = map(turns, pair)
            n = common_turns(good, bad)
            values = (render(good[:n], encode, end_id)[0], *render(good[n:], encode, end_id),
                      *render(bad[n:], encode, end_id))
            rows.append({"prompt_turns": n, **dict(zip(names, values))})
        return pa.array(rows, pa.struct([("prompt_turns", pa.int32()), *((n, ints) for n in names)]))

    kind = "struct<prompt_turns: int, " + ", ".join(f"{n}: array<int>" for n in names) + ">"
    done = F.arrow_udf(format_all, kind).asNondeterministic()("chosen", "rejected")
    return pairs.select("pair_id", done.alias("formatted")).select("pair_id", "formatted.*")
