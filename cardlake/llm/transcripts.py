"""Chat transcripts: recover who speaks with a hidden Markov model, then render canonical turns.

Each line of a transcript is observed as its speaker marker, whether an empty line comes before it, its length and
whether it ends in a question. The hidden state says whose turn the line belongs to and whether it opens the
turn. The model starts from rough odds and is re-estimated from Spark's counts over all transcripts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
SPEAKERS = {
    "system": "system sys instructions context",
    "user": "user human you customer client prompt question instruction input me q",
    "assistant": "assistant ai bot chatbot model agent answer response output gpt a",
}
SPEAKER = {name: k for k, role in enumerate(ROLES) for name in SPEAKERS[role].split()}
MARKER = re.compile(r"[#*\[<|> \t]{0,8}([^\W\d_][\w' -]{0,24}?)[\]>|* \t]{0,8}(?::[* \t]*|(?<=[\]>])|$)")
HEADED = re.compile(r"\s*(?:#|\[|<|\*\*)")
STATES = 2 * len(ROLES)
CODES = 5 * 2 * 3 * 2
ROUNDS = 3


def speakers(lines: list[str]) -> list[tuple[int, int] | None]:
    """For each line the role of the speaker it names (3: another name) and the length of the marker; None where it names none.

    Answers hold headings and notes that look like markers ("# Introduction", "Note:"). So other names count only where the
    transcript does not mark both user and assistant by known names, and those set like headings only if they recur.
    """
    found = []
    for line in lines:
        match = MARKER.match(line) if line.strip() else None
        headed = bool(match and HEADED.match(line))
        name = match[1].strip().lower() if match and (":" in match[0] or headed) else None
        found.append((name, headed, match.end() if match else 0))
    known = {SPEAKER[name] for name, _, _ in found if name in SPEAKER}
    times = Counter(name for name, _, _ in found)
    others = not known.issuperset((1, 2))
    return [
        (SPEAKER.get(name, 3), end) if name and (name in SPEAKER or (others and (not headed or times[name] > 1))) else None
        for name, headed, end in found
    ]


def observe(lines: list[str]) -> tuple[np.ndarray, list[int]]:
    """A code for each line with text, and how many characters its marker takes. Empty lines have code -1."""
    codes, cuts = np.full(len(lines), -1), [0] * len(lines)
    gap = 1
    for k, (line, named) in enumerate(zip(lines, speakers(lines))):
        if not line.strip():
            gap = 1
            continue
        speaker, cuts[k] = named or (4, 0)
        size = len(line) - cuts[k]
        codes[k] = ((speaker * 2 + gap) * 3 + (size > 40) + (size > 200)) * 2 + line.rstrip().endswith("?")
        gap = 0
    return codes, cuts


def first_guess() -> tuple[np.ndarray, np.ndarray]:
    """Counts worth of belief about (state, next state) and (state, line code); the last row of the first is the start."""
    moves = np.zeros((STATES + 1, STATES))
    follow = np.array([[1, 80, 19], [1, 9, 90], [1, 90, 9]])
    for role in range(3):
        for opened in (0, 1):
            moves[2 * role + opened, 0::2] = 40 * follow[role] / 100
            moves[2 * role + opened, 2 * role + 1] += 60
    moves[STATES, 0::2] = [15, 75, 10]
    emits = np.zeros((STATES, 5, 2, 3, 2))
    for role in range(3):
        emits[2 * role, :3] = 1
        emits[2 * role, role] = 60
        emits[2 * role, 3] = 10
        emits[2 * role, 4, 1], emits[2 * role, 4, 0] = 20, 0.2
        emits[2 * role + 1, :3] = 0.05
        emits[2 * role + 1, 3] = 1
        emits[2 * role + 1, 4, 0], emits[2 * role + 1, 4, 1] = 60, 8
    emits[2, ..., 1] *= 2
    return moves, emits.reshape(STATES, CODES)


def viterbi(codes: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> np.ndarray:
    """The likeliest states of the coded lines; ``moves`` and ``emits`` hold log probabilities."""
    back = np.zeros((len(codes), STATES), np.int8)
    score = moves[STATES] + emits[:, codes[0]]
    for k in range(1, len(codes)):
        step = score[:, None] + moves[:STATES]
        back[k] = step.argmax(axis=0)
        score = step.max(axis=0) + emits[:, codes[k]]
    states = np.zeros(len(codes), np.int64)
    states[-1] = score.argmax()
    for k in range(len(codes) - 1, 0, -1):
        states[k - 1] = back[k, states[k]]
    return states


def _logs(counts: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1e-9))


def turns(text: str | None, moves: np.ndarray, emits: np.ndarray) -> list[dict[str, str]]:
    """The transcript's turns as role and text, without markers."""
    lines = (text or "").split("\n")
    codes, cuts = observe(lines)
    full = np.flatnonzero(codes >= 0)
    if not len(full):
        return []
    states = dict(zip(full.tolist(), viterbi(codes[full], moves, emits).tolist()))
    result: list[tuple[str, list[str]]] = []
    for k, line in enumerate(lines):
        state = states.get(k, 1)
        if state % 2 == 0:
            result.append((ROLES[state // 2], [line[cuts[k] :]]))
        elif result:
            result[-1][1].append(line)
    return [{"role": role, "text": "\n".join(part).strip()} for role, part in result]


def train(transcripts: DataFrame, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Log probabilities of moves and line codes, re-estimated from the best paths through all transcripts."""
    guess = first_guess()
    moves, emits = map(_logs, guess)
    for _ in range(rounds):

        def count(batches: Iterator[pa.RecordBatch], moves: np.ndarray = moves, emits: np.ndarray = emits) -> Iterator[pa.RecordBatch]:
            total = np.zeros((STATES + 1) * STATES + STATES * CODES, np.int64)
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    codes = observe((text or "").split("\n"))[0]
                    codes = codes[codes >= 0]
                    if len(codes):
                        states = viterbi(codes, moves, emits)
                        np.add.at(total, np.concatenate(([STATES], states[:-1])) * STATES + states, 1)
                        np.add.at(total, (STATES + 1) * STATES + states * CODES + codes, 1)
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "n"])

        cells = transcripts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
        total = np.zeros((STATES + 1) * STATES + STATES * CODES)
        for cell, n in cells:
            total[cell] = n
        split = (STATES + 1) * STATES
        moves = _logs(guess[0] + total[:split].reshape(STATES + 1, STATES) * (guess[0] > 0))
        emits = _logs(guess[1] + total[split:].reshape(STATES, CODES))
    return moves, emits


def format_chats(transcripts: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Canonical chats of raw transcripts (conv_id, text; other columns are ignored).

    Returns conv_id, turns (role and text) and chat, the turns as ``<|role|>``, a line feed and the text, one after the
    other. NULL and blank transcripts have no turns and an empty chat; equal rows give equal results.
    """
    moves, emits = train(transcripts, rounds)
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [turns(text, moves, emits) for text in batch.column("text").to_pylist()]
            chats = ["\n".join(f"<|{t['role']}|>\n{t['text']}" for t in chat) for chat in found]
            yield pa.record_batch([batch.column("conv_id"), pa.array(found, kind), pa.array(chats, pa.string())], ["conv_id", "turns", "chat"])

    return transcripts.select("conv_id", "text").mapInArrow(run, f"conv_id {dict(transcripts.dtypes)['conv_id']}, turns array<struct<role: string, text: string>>, chat string")
