"""A small sequential model of the service, on Python sets, for tests.

It applies requests one at a time exactly as the service would, so Spark's
set-based replay can be checked against it on small inputs.
"""

from __future__ import annotations

import re

ADD, DELETE, REPLACE = "bucket-add", "bucket-delete", "bucket-replace"
UNKNOWN = "ACTION_UNKNOWN_ACTION_TYPE"
INVALID = "ACTION_BUCKET_INVALID_BUCKET_PARAMETERS"
SQL = "ACTION_BUCKET_SQL_BUCKET_ERROR"

_EDGE = "".join(chr(i) for i in range(0x21))
_HEX = "0123456789abcdefABCDEF"


def split_lines(payload: str) -> list[str]:
    text = payload.replace("\r\n", "\n").replace("\r", "\n")
    if text == "":
        return [""]
    parts = text.split("\n")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def normalized(payload: str) -> list[str]:
    out: list[str] = []
    for line in split_lines(payload):
        value = line.strip(_EDGE).lower()
        if value not in out:
            out.append(value)
    return out


def form_decode(text: str) -> str | None:
    """Form decoding: '+' is a space, runs of %XX are UTF-8 bytes, bad escapes give None."""
    out: list[str] = []
    i = 0
    while i < len(text):
        ch = text[i]
        if ch == "%":
            raw = bytearray()
            while i < len(text) and text[i] == "%":
                pair = text[i + 1:i + 3]
                if len(pair) < 2 or pair[0] not in _HEX or pair[1] not in _HEX:
                    return None
                raw.append(int(pair, 16))
                i += 3
            out.append(raw.decode("utf-8", errors="replace"))
            continue
        out.append(" " if ch == "+" else ch)
        i += 1
    return "".join(out)


def parse_bucket_id(raw: str | None) -> int | None:
    if raw is None or not re.fullmatch(r"[+-]?[0-9]+", raw):
        return None
    value = int(raw)
    return value if -(2**63) <= value < 2**63 else None


def check(action: str, params: dict, payload: str | None) -> dict:
    act = action.lower() if action.lower() in (ADD, DELETE, REPLACE) else None
    bid = parse_bucket_id(params.get("bucket_id"))
    env = "dev" if params.get("isdev") == "1" else "prod"
    lines = normalized(payload) if payload is not None else []
    decoded = [form_decode(x) for x in lines]
    if act is None:
        err = UNKNOWN
    elif bid is None or payload is None or not lines:
        err = INVALID
    elif any(v is None for v in decoded) or (act == REPLACE and len(set(decoded)) < len(decoded)):
        err = SQL
    else:
        err = None
    return {"action": act, "bucket_id": bid, "env": env, "error_id": err,
            "status": 1 if err is None else 0, "decoded": decoded}


def replay(members: set[tuple], requests: list[tuple], history: list | None = None
           ) -> tuple[set[tuple], dict[int, dict]]:
    """Apply requests (seq, action, params, payload), copies included, in seq order.

    When ``history`` is a list, (seq, env, bucket_id, action, before, after)
    is appended for every accepted request.
    """
    buckets: dict[tuple, set] = {}
    for env, bid, value in members:
        buckets.setdefault((env, bid), set()).add(value)
    seen: dict[int, tuple] = {}
    for row in requests:
        seen.setdefault(row[0], row)
    receipts: dict[int, dict] = {}
    for seq in sorted(seen):
        _, action, params, payload = seen[seq]
        r = check(action, params or {}, payload)
        rec = {"action": r["action"], "env": r["env"], "bucket_id": r["bucket_id"],
               "status": r["status"], "error_id": r["error_id"], "old_values_count": None,
               "new_values_count": None, "added_count": None, "deleted_count": None,
               "added_values": None}
        if r["status"] == 1:
            key = (r["env"], r["bucket_id"])
            before = buckets.get(key, set())
            values = set(r["decoded"])
            if r["action"] == ADD:
                after = before | values
                rec.update(added_count=len(values - before), new_values_count=len(after),
                           added_values=sorted(r["decoded"]))
            elif r["action"] == DELETE:
                after = before - values
                rec.update(old_values_count=len(before), deleted_count=len(before & values),
                           new_values_count=len(after))
            else:
                after = set(values)
                rec.update(old_values_count=len(before), new_values_count=len(after))
            buckets[key] = after
            if history is not None:
                history.append((seq, key[0], key[1], r["action"], before, after))
        receipts[seq] = rec
    final = {(env, bid, v) for (env, bid), vals in buckets.items() for v in vals}
    return final, receipts
