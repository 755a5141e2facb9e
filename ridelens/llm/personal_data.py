"""Find personal data with fixed patterns and a trained character tagger.

The patterns find e-mail addresses, IP addresses, card and phone numbers in
their usual form. A bidirectional LSTM over characters with a CRF on top finds
more, such as numbers with unusual separators and addresses that are spelled
out. It reads every text whole, in overlapping windows. Where windows disagree,
the set of spans with the best total score wins; spans of the patterns always
stay.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.tables import by_small_batches

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: An address with its signs written in any way, as in "name (at) host dot org".
_SPELLED = re.compile(
    r"[^\s()\[\]{}@]+ ?(?:@|[(\[{]? ?\bat\b ?[)\]}]?) ?[\w-]+(?:(?:\.| \. | ?[(\[{]? ?\bdot\b ?[)\]}]? ?)[\w-]+)+$", re.IGNORECASE
)

_WORD_REST = re.compile(r"\w{0,20}")
#: Characters before a tagged place in which an address may start.
LONGEST_NAME = 40

#: Characters that a window (or a training row) holds, and those that it shares with the next one.
WINDOW, SHARED = 128, 48

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    """Whether 13 to 19 digits carry a right check digit."""
    digits = [int(d) for d in _digits(number)[:20]]
    doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[-1::-2]) + doubled) % 10 == 0


def _is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def pattern_spans(text: str) -> list[Span]:
    """Personal data in its usual form: the leftmost matches of each kind that do not overlap."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        domain = _DOMAIN.match(text, at + 1)
        start = done + len(before.rstrip(_LOCAL))
        done = at + 1
        if domain and start < at:
            spans.append(("email", start, domain.end()))
            done = domain.end()
        at = text.find("@", done)
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if _is_address(m.group())]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if passes_luhn(m.group())]
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return spans


def _plausible(kind: str, text: str, start: int, end: int) -> Span | None:
    """The personal data at a tagged place of a text, if it can be what the tagger says.

    Addresses are taken whole where the tagger sees only a part of them.
    """
    if kind == "email":
        end += len(_WORD_REST.match(text, end).group())
        around = max(0, start - LONGEST_NAME)
        address = _SPELLED.search(text[around:end])
        return (kind, around + address.start(), end) if address else None
    own = text[start:end]
    digits = _digits(own)
    if own != own.strip():
        return None
    if kind == "ip":
        parts = re.findall("[0-9]+", own)
        right = len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    elif re.search(r"[^0-9 ().+/-]", own):
        right = False
    else:
        right = passes_luhn(digits) if kind == "card" else 9 <= len(digits) <= 15
    return (kind, start, end) if right else None


# --- the tagger ---------------------------------------------------------------------------------------

#: Tags: 0 outside, then the beginning and the inside of each kind.
TAGS = 1 + 2 * len(KINDS)

#: Closes all gates at padding, so that a text's states do not depend on the padding around it.
_WIPE = -60.0


#: Small numbers for characters: ASCII with letters folded and one digit, 1 for all others. 0 pads windows.
_CODES = np.array([ord(chr(p).lower()) - 30 if 32 <= p < 127 else 1 for p in range(128)], np.uint8)
_CODES[48:58] = 18


def _codes(text: str) -> np.ndarray:
    return _CODES[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 127)]


def _lstm(x: np.ndarray, w: dict, side: str) -> dict:
    """States of one direction over windows ``x`` (steps, windows), with all that training needs."""
    steps, n = x.shape
    size = w[f"h{side}"].shape[0]
    h, c = np.zeros((steps + 1, n, size), np.float32), np.zeros((steps + 1, n, size), np.float32)
    gates = np.empty((steps, n, 4 * size), np.float32)
    for t in range(steps):
        g = w[f"x{side}"][x[t]] + h[t] @ w[f"h{side}"]
        g[:, : 3 * size] = 1 / (1 + np.exp(-g[:, : 3 * size]))
        g[:, 3 * size :] = np.tanh(g[:, 3 * size :])
        forget, enter, out, new = np.split(g, 4, axis=1)
        c[t + 1] = forget * c[t] + enter * new
        h[t + 1] = out * np.tanh(c[t + 1])
        gates[t] = g
    return {"h": h, "c": c, "gates": gates, "x": x}


def _lstm_slopes(run: dict, dh: np.ndarray, w: dict, side: str) -> dict:
    steps, size = len(dh), dh.shape[2]
    slopes = {f"h{side}": np.zeros_like(w[f"h{side}"])}
    later_h, later_c = np.zeros_like(dh[0]), np.zeros_like(dh[0])
    into = np.empty_like(run["gates"])
    for t in reversed(range(steps)):
        forget, enter, out, new = np.split(run["gates"][t], 4, axis=1)
        own, bent = dh[t] + later_h, np.tanh(run["c"][t + 1])
        dc = later_c + own * out * (1 - bent**2)
        dg = np.concatenate([dc * run["c"][t] * forget * (1 - forget), dc * new * enter * (1 - enter), own * bent * out * (1 - out), dc * enter * (1 - new**2)], axis=1)
        into[t] = dg
        slopes[f"h{side}"] += run["h"][t].T @ dg
        later_h, later_c = dg @ w[f"h{side}"].T, dc * forget
    is_code = (run["x"].reshape(-1, 1) == np.arange(len(w[f"x{side}"]))).astype(np.float32)
    slopes[f"x{side}"] = is_code.T @ into.reshape(is_code.shape[0], -1)
    return slopes


def _emissions(x: np.ndarray, w: dict) -> tuple[np.ndarray, dict, dict, np.ndarray]:
    forth, back = _lstm(x, w, "f"), _lstm(x[::-1], w, "b")
    states = np.concatenate([forth["h"][1:], back["h"][1:][::-1]], axis=2)
    return states @ w["out"] + w["bias"], forth, back, states


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _crf_slopes(scores: np.ndarray, moves: np.ndarray, gold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the negative log-likelihood: expected tags and moves less the true ones."""
    steps, n, _ = scores.shape
    ahead, behind = scores.copy(), np.zeros_like(scores)
    for t in range(1, steps):
        ahead[t] += _log_sum(ahead[t - 1][:, :, None] + moves, 1)
        behind[-t - 1] = _log_sum(moves + (scores[-t] + behind[-t])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    tags = np.exp(ahead + behind - total[:, None])
    joint = ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None]
    moved = np.exp(joint).sum((0, 1))
    np.add.at(moved, (gold[:-1].ravel(), gold[1:].ravel()), -1)
    tags[np.arange(steps)[:, None], np.arange(n), gold] -= 1
    return tags, moved


def train_tagger(rows: Sequence[tuple[str, Sequence[Span]]], size: int = 16, rounds: int = 700, seed: int = 1) -> dict:
    """Weights of a tagger learnt from texts with their labelled spans (kind, start, end)."""
    rng = np.random.default_rng(seed)
    texts = np.zeros((WINDOW, len(rows)), np.int64)
    tags = np.zeros((WINDOW, len(rows)), np.int64)
    for k, (text, spans) in enumerate(rows):
        codes = _codes(text)[:WINDOW]
        texts[: len(codes), k] = codes
        for kind, start, end in spans:
            tags[start:end, k] = 2 + 2 * KINDS.index(kind)
            tags[start : start + 1, k] = 1 + 2 * KINDS.index(kind)
    w = {"out": rng.normal(0, 0.2, (2 * size, TAGS)), "bias": np.zeros(TAGS), "moves": np.zeros((TAGS, TAGS))}
    for side in "fb":
        w[f"x{side}"], w[f"h{side}"] = rng.normal(0, 0.3, (98, 4 * size)), rng.normal(0, 0.15, (size, 4 * size))
        w[f"x{side}"][:, :size] += 1  # remember at first
        w[f"x{side}"][0] = _WIPE
    w = {k: v.astype(np.float32) for k, v in w.items()}
    mean, square = {k: 0 * v for k, v in w.items()}, {k: 0 * v for k, v in w.items()}
    for i in range(1, rounds + 1 if rows else 1):
        pick = rng.integers(0, len(rows), 48)
        x, gold = texts[:, pick], tags[:, pick]
        scores, forth, back, states = _emissions(x, w)
        d, moved = _crf_slopes(scores, w["moves"], gold)
        slopes = {"moves": moved, "bias": d.sum((0, 1)), "out": np.tensordot(states, d, ((0, 1), (0, 1)))}
        dh = d @ w["out"].T
        slopes |= _lstm_slopes(forth, dh[:, :, :size], w, "f") | _lstm_slopes(back, dh[::-1, :, size:], w, "b")
        for k, slope in slopes.items():
            slope = np.clip(slope / len(pick), -5, 5)
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope**2
            step = (mean[k] / (1 - 0.9**i)) / (np.sqrt(square[k] / (1 - 0.99**i)) + 1e-7)
            w[k] = (w[k] - 0.015 * (1 - i / (rounds + 1)) * step).astype(np.float32)
        w["xf"][0] = w["xb"][0] = _WIPE
    return w


def _tag_scores(x: np.ndarray, w: dict) -> np.ndarray:
    """The scores of :func:`_emissions`, several times as fast: both directions at once, one ``tanh`` for all gates."""
    steps, n = x.shape
    size = len(w["hf"])
    half = np.repeat(np.array([0.5, 1], np.float32), (3 * size, size))  # 1 / (1 + exp(-g)) = (1 + tanh(g / 2)) / 2
    into = [np.ascontiguousarray((w[k] * half).T) for k in ("xf", "xb")]
    onward = np.stack([(w[k] * half).T for k in ("hf", "hb")])
    out = [np.ascontiguousarray(part.T) for part in np.split(w["out"], 2)]
    scores = np.zeros((steps, TAGS, n), np.float32) + w["bias"][:, None]
    h, c, g = (np.zeros((2, rows, n), np.float32) for rows in (size, size, 4 * size))
    own, x = np.empty_like(g), x.astype(np.intp)
    for t in range(steps):
        np.take(into[0], x[t], axis=1, out=own[0], mode="clip")
        np.take(into[1], x[-1 - t], axis=1, out=own[1], mode="clip")
        np.matmul(onward, h, out=g)
        g += own
        np.tanh(g, out=g)
        g[:, : 3 * size] += 1
        g[:, : 3 * size] *= 0.5
        c *= g[:, :size]
        c += g[:, size : 2 * size] * g[:, 3 * size :]
        np.multiply(np.tanh(c), g[:, 2 * size : 3 * size], out=h)
        scores[t] += out[0] @ h[0]
        scores[-1 - t] += out[1] @ h[1]
    return scores.transpose(0, 2, 1)


def _best_tags(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The tags of each window with the highest total of scores and moves between them."""
    best, came = scores[0], np.zeros(scores.shape, np.int8)
    for t in range(1, len(scores)):
        ways = best[:, :, None] + moves
        came[t] = ways.argmax(1)
        best = ways.max(1) + scores[t]
    tags = np.zeros(scores.shape[:2], np.int64)
    tags[-1] = best.argmax(1)
    for t in reversed(range(1, len(scores))):
        tags[t - 1] = came[t][np.arange(scores.shape[1]), tags[t]]
    return tags


def _may_hold_spans(leads: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Whether any run of tags could beat "outside" in each window; ``leads`` tells by how much the best tag does so alone.

    The bound takes the best move into, within and out of a run, so that no span is lost.
    """
    last = len(leads) - 1
    enter, stay, leave = (float(m.max() - moves[0, 0]) for m in (moves[0, 1:], moves[1:, 1:], moves[1:, 0]))
    upto = np.cumsum(leads + stay, axis=0, dtype=np.float64)
    before = np.concatenate([np.zeros((1, leads.shape[1])), upto[:last] - enter])
    after = np.concatenate([upto[:last] + leave, upto[last:]])
    return (after - np.minimum.accumulate(before)).max(0) - stay > -0.001


def _decode(x: np.ndarray, w: dict) -> tuple[np.ndarray, np.ndarray]:
    """The best tags of each window, and how far each tag's score lies above that of "outside"."""
    scores = _tag_scores(x, w)
    scores[:, :, 1:] -= 1000 * (x == 0)[:, :, None]  # padding is outside
    some = np.flatnonzero(_may_hold_spans(scores[:, :, 1:].max(2) - scores[:, :, 0], w["moves"]))
    tags, gains = np.zeros(x.shape, np.int64), np.zeros(x.shape, np.float32)
    if len(some):
        own = scores[:, some]
        tags[:, some] = _best_tags(own, w["moves"])
        gains[:, some] = np.take_along_axis(own, tags[:, some, None], 2)[:, :, 0] - own[:, :, 0]
    return tags, gains


def _best_apart(found: dict[Span, float]) -> list[Span]:
    """The spans without overlap that have the highest total score."""
    spans = sorted(found, key=lambda s: (s[2], s))
    ends, totals, chosen = [s[2] for s in spans], [0.0], []
    for k, span in enumerate(spans):
        before = bisect_right(ends, span[1], 0, k)
        gain = totals[before] + found[span]
        chosen.append(before if gain > totals[-1] else None)
        totals.append(max(gain, totals[-1]))
    out, k = [], len(spans)
    while k:
        if chosen[k - 1] is not None:
            out.append(spans[k - 1])
            k = chosen[k - 1]
        else:
            k -= 1
    return out


def tagged_spans(texts: Sequence[str], w: dict) -> list[list[Span]]:
    """Spans that the tagger finds in each text, windows reconciled."""
    windows = [(k, start) for k, text in enumerate(texts) for start in range(0, max(len(text) - SHARED, min(len(text), 1)), WINDOW - SHARED)]
    windows.sort(key=lambda at: len(texts[at[0]]) - at[1] if len(texts[at[0]]) - at[1] < WINDOW else WINDOW)
    found: list[dict[Span, float]] = [{} for _ in texts]
    for first in range(0, len(windows), 512):
        part = [(k, start, _codes(texts[k][start : start + WINDOW])) for k, start in windows[first : first + 512]]
        x = np.zeros((len(part), max(len(codes) for *_, codes in part)), np.uint8)
        for row, (*_, codes) in zip(x, part):
            row[: len(codes)] = codes
        tags, gains = _decode(np.ascontiguousarray(x.T), w)
        for begin, column in zip(*(at.tolist() for at in np.nonzero(tags % 2 == 1))):
            own, (k, start, _) = tags[:, column], part[column]
            end = begin + 1
            while end < len(own) and own[end] == own[begin] + 1:
                end += 1
            span = _plausible(KINDS[(own[begin] - 1) // 2], texts[k], start + begin, start + end)
            if span:
                found[k][span] = found[k].get(span, 0) + max(0.01, float(gains[begin:end, column].sum()))
    return [_best_apart(f) for f in found]


# --- made-up labelled text ----------------------------------------------------------------------------


def sampled_contexts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", count: int = 200, chars: int = 2000) -> list[str]:
    """The first ``chars`` characters of ``count`` documents, chosen by a hash of their ids: the same in any order of rows."""
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.substring(text_col, 1, chars).alias("text"))
    return [r.text for r in texts.orderBy(F.xxhash64("id"), "id", "text").limit(count).collect()]


def made_up_rows(contexts: Sequence[str], count: int = 4000, seed: int = 1) -> list[tuple[str, list[Span]]]:
    """Labelled training rows: made-up personal data, and numbers that are none, between words of ``contexts``."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    syllables = [a + b for a in "bcdfghjklmnprstvwz" for b in ("a", "e", "i", "o", "u", "an", "er", "in", "on", "th")]
    made_up = lambda: "".join(rng.choice(syllables) for _ in range(rng.randrange(1, 5)))
    words = [w for text in contexts for w in text.split() if not re.search("[0-9@]", w)]
    words += [made_up() for _ in range(len(words) // 2 + 100)]
    name = lambda: re.sub("[^a-z]", "", rng.choice(words).lower()) or made_up()

    def email():
        at, dot = rng.choice([("@", "."), ("@", "."), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", "."), (" @ ", "."), (" at ", " dot "), (" at ", " dot "), (" at ", " dot "), (" (at) ", ".")])
        more = rng.choice(["", "", name(), f".{name()}", f"_{name()}", number(2)])
        return f"{name()}{more}{at}{name()}{rng.choice(['', number(1)])}{dot}{rng.choice(['com', 'org', 'net', 'de'])}"

    def card():
        digits = number(15)
        digits = next(digits + d for d in "0123456789" if passes_luhn(digits + d))
        return rng.choice(["", " ", "-", ".", "  ", "/"]).join(digits[i : i + 4] for i in range(0, 16, 4))

    def phone():
        a, b, c = number(3), number(3), number(4)
        return rng.choice([f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"+49 {a} {b}{c}", f"00{a} {b} {c}", f"1-{a}-{b}-{c}", f"0{a}/{b} {c}", f"0{a}/{b}{c}", f"0{a} {b}{c}"])

    def ip():
        return rng.choice([".", ".", " . ", "[.]"]).join(str(rng.randrange(256)) for _ in range(4))

    def nothing():
        date = f"{rng.randrange(1900, 2100)}-{rng.randrange(10, 13)}-{rng.randrange(10, 29)}"
        code = "".join(rng.choice("0123456789abcdef") for _ in range(rng.choice([8, 32, 40])))
        book = rng.choice(["978-{}-{}-{}-{}", "978 {} {} {} {}"]).format(number(1), number(rng.randrange(2, 5)), number(rng.randrange(3, 6)), number(1))
        talk = rng.choice([f"{name()} at {name()}", f"{name()} at {name()}. {name()}", f"at {number(1)}.{number(2)}", f"{name()} dot {name()}"])
        return rng.choice([date, code, book, talk, number(rng.randrange(1, 8)), f"{number(2)}:{number(2)}", f"${number(2)},{number(3)}.{number(2)}", f"v{number(1)}.{number(2)}.{number(1)}", f"{number(4)}-{number(4)}", f"@{name()}", f"{name()}{number(2)}", ""])

    made = {"email": email, "ip": ip, "card": card, "phone": phone, "": nothing}
    rows = []
    for _ in range(count):
        text, spans = " ".join(rng.choices(words, k=rng.randrange(16)))[-rng.randrange(1, 80) :], []
        for _ in range(rng.choice([1, 1, 2])):
            kind = rng.choice([*made, ""])
            text += rng.choice([" ", " ", " ", "\n", ": ", "### ", "("]) if text else ""
            own = made[kind]()
            if kind and len(text) + len(own) <= WINDOW:
                spans.append((kind, len(text), len(text) + len(own)))
            elif kind:
                break
            text += own + rng.choice([" ", " ", ", ", ". ", "&&& ", ") "]) + " ".join(rng.choices(words, k=rng.randrange(4)))
        if rng.random() < 0.8:  # most windows end within a text
            text += " " + " ".join(rng.choices(words, k=WINDOW // 2))
        rows.append((text[:WINDOW], spans))
    return rows


def find_personal_data(docs: DataFrame, weights: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: its id, and its spans (kind, start, end, by_pattern) in code points.

    Spans of the patterns come in full; the tagger adds those that overlap none
    of them. Null and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for k, (text, more) in enumerate(zip(texts, tagged_spans(texts, shared.value))):
                spans = pattern_spans(text)
                taken = sorted((start, end) for _, start, end in spans)
                reach = np.maximum.accumulate([end for _, end in taken]) if taken else []
                out[k] = [(*s, True) for s in spans]
                for s in more:
                    before = bisect_right(taken, (s[2] - 1, len(text) + 1))
                    if not before or reach[before - 1] <= s[1]:
                        out[k].append((*s, False))
                out[k].sort(key=lambda s: (KINDS.index(s[0]), s[1]))
            rows = [[dict(zip(("kind", "start", "end", "by_pattern"), s)) for s in spans] for spans in out]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    rows = docs.selectExpr(f"cast(`{id_col}` as long) as doc_id", f"cast(`{text_col}` as string) as text")
    return by_small_batches(rows).mapInArrow(find, "doc_id long, spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>")
