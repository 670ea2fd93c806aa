"""Chat transcripts as text, parsed into turns and written in one canonical form.

Exported transcripts mark speakers in many ways, leave marks out, or carry lines
that only look like one.  A hidden Markov model reads a transcript line by line.
Its hidden states say who speaks and whether a turn starts; what it observes is
the line's speaker marker and form.  A Viterbi search finds the most likely
states, which cut the transcript into turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.llm.common import column, nonempty

ROLES = ("system", "user", "assistant")
_STATES = [(role, start) for role in ROLES for start in (True, False)]
_TURNS = "array<struct<role:string,text:string>>"

# Names that transcripts give their speakers.
_NAMES = {
    "system": "system instructions context".split(),
    "user": "user human customer question q prompter me you client".split(),
    "assistant": "assistant ai bot agent answer a model gpt chatbot response support".split(),
}
_ROLE_OF = {name: role for role, names in _NAMES.items() for name in names}
# "### User:", "**Human**:", "[assistant]", "<|user|>", "<|im_start|>user", "Q: "; the rest of the line is text.
_MARKER = re.compile(
    r"\s*(?:<\|im_start\|>\s*(\w+)|<\|(\w+)\|>|\[(\w+)\]:?|(?:#+\s*|\*\*|>\s*)?(\w+)(?:\*\*)?\s*:(?:\*\*)?|#+\s*(\w+)\s*$)[ \t]*")
_END_MARKS = re.compile(r"\s*<\|(?:im_end|end|eot_id|endoftext)\|>\s*$")


def marker(line: str) -> tuple[str, str]:
    """What marks the speaker of a line, and the text behind it.

    The first is a role, ``name`` for a marker with an unknown name, or ``none``."""
    found = _MARKER.match(line)
    if not found:
        return "none", line
    role = _ROLE_OF.get(next(g for g in found.groups() if g).lower())
    return (role, line[found.end():]) if role else ("name", line)


def observe(line: str, after_blank: bool) -> tuple[str, str]:
    """A line's two observations: its marker, and its form."""
    kind, text = marker(line)
    text = text.strip()
    form = "empty" if not text else "question" if text.endswith("?") else "short" if len(text) < 60 else "long"
    return kind, form + "+" * after_blank


@dataclass
class Model:
    """Log-probabilities of the first state, of moves between states, and of observations by state.

    Observations that training never met say nothing about the state."""

    first: np.ndarray
    moves: np.ndarray
    seen: list[dict[str, np.ndarray]]

    def states(self, lines: list[str]) -> list[int]:
        """The most likely states of a transcript's lines."""
        now, came, blank, cache = self.first, [], False, {}
        for line in lines:
            key = observe(line, blank)
            blank = not line.strip()
            if key not in cache:
                cache[key] = sum(s.get(k, 0.0) for s, k in zip(self.seen, key, strict=True))
            if not came:
                came.append(None)
                now = now + cache[key]
            else:
                ways = now[:, None] + self.moves
                came.append(ways.argmax(axis=0))
                now = ways.max(axis=0) + cache[key]
        at = int(now.argmax())
        path = [at]
        for back in came[:0:-1]:
            at = int(back[at])
            path.append(at)
        return path[::-1]

    def turns(self, transcript: str | None) -> list[dict]:
        """A transcript's turns (role, text), without markers and without turns that hold no text."""
        lines = (transcript or "").replace("\r\n", "\n").split("\n")
        out: list[tuple[str, list[str]]] = []
        for line, state in zip(lines, self.states(lines), strict=True):
            role, start = _STATES[state]
            kind, text = marker(line)
            text = _END_MARKS.sub("", text if start and kind == role else line)
            if start or not out or out[-1][0] != role:
                out.append((role, []))
            out[-1][1].append(text)
        found = [{"role": role, "text": "\n".join(part).strip()} for role, part in out]
        return [turn for turn in found if turn["text"]]


def _log_share(counts: np.ndarray, axis: int = -1) -> np.ndarray:
    return np.log((counts + 0.1) / (counts + 0.1).sum(axis=axis, keepdims=True))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Events of labelled transcripts: first states, moves, and observations."""
    counts: dict[tuple[str, int, str], int] = {}

    def add(kind: str, state: int, value: str) -> None:
        counts[kind, state, value] = counts.get((kind, state, value), 0) + 1

    for batch in nonempty(batches):
        for parts in column(batch, "parts").to_pylist():
            last, blank = None, False
            for part in parts or []:
                if part is None or part["role"] not in ROLES:
                    continue
                for i, line in enumerate((part["text"] or "").split("\n")):
                    state = _STATES.index((part["role"], i == 0))
                    add("first" if last is None else "move", state if last is None else last, str(state))
                    for kind, value in zip(("marker", "form"), observe(line, blank), strict=True):
                        add(kind, state, value)
                    last, blank = state, not line.strip()
    rows = [{"kind": k, "state": s, "value": v, "n": n} for (k, s, v), n in counts.items()]
    yield pa.RecordBatch.from_pylist(rows, pa.schema(
        [("kind", pa.string()), ("state", pa.int32()), ("value", pa.string()), ("n", pa.int64())]))


def train(labelled: DataFrame) -> Model:
    """Count how ``labelled`` transcripts run.

    ``parts`` holds a transcript's turns in order, array<struct<role, text>>,
    the text as it stands in the transcript, marker included.  Parts with
    another role are skipped.  The model has a few dozen numbers, whatever the
    size of the input; without input all states are alike likely."""
    events = labelled.select("parts").mapInArrow(_examples, "kind string, state int, value string, n long")
    n = len(_STATES)
    first, moves = np.zeros(n), np.zeros((n, n))
    seen: list[dict[str, np.ndarray]] = [{}, {}]
    for row in events.groupBy("kind", "state", "value").agg(F.sum("n").alias("n")).collect():
        if row["kind"] == "first":
            first[int(row["value"])] += row["n"]
        elif row["kind"] == "move":
            moves[row["state"], int(row["value"])] += row["n"]
        else:
            by_state = seen[row["kind"] == "form"].setdefault(row["value"], np.zeros(n))
            by_state[row["state"]] += row["n"]
    logs = []
    for part in seen:
        # A state with few examples leans on how common an observation is over all states.
        total = sum(part.values(), np.zeros(n))
        logs.append({value: np.log((counts + counts.sum() / total.sum()) / (total + 1)) for value, counts in part.items()})
    return Model(_log_share(first), _log_share(moves), logs)


def turns(transcript: Column, model: Model) -> Column:
    """Array column of the turns (role, text) of a transcript column; null and blank ones have none."""

    @F.arrow_udf(_TURNS)
    def parse(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.array([model.turns(t.as_py()) for t in texts], kind)

    return parse(transcript)


def render(found: Column) -> Column:
    """Turns in canonical form: each between ``<|im_start|>role`` and ``<|im_end|>``, a line for each mark."""
    parts = F.transform(found, lambda t: F.concat(
        F.lit("<|im_start|>"), t["role"], F.lit("\n"), t["text"], F.lit("<|im_end|>\n")))
    return F.array_join(parts, "")
