"""A plain-Python statement of the sync rules, used to check the Spark jobs.

It applies snapshots one at a time, row by row, exactly as the rules read,
with no attempt at efficiency.
"""

from __future__ import annotations

import unicodedata

from ledgerline.specs import DatasetSpec


def fold(text):
    """Case- and accent-blind form of a key part (NULL stays NULL)."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()


def match_key(row: dict, spec: DatasetSpec):
    if spec.collation:
        return tuple(fold(row[k]) for k in spec.key)
    return tuple(row[k] for k in spec.key)


def first_per_key(staged: list[dict], spec: DatasetSpec) -> dict:
    out = {}
    for row in sorted(staged, key=lambda r: r["row_no"]):
        out.setdefault(match_key(row, spec), row)
    return out


def repair(rows: list[dict], spec: DatasetSpec) -> list[dict]:
    out = []
    for r in rows:
        r = dict(r)
        for c in spec.respelled:
            if r[c] is None:
                r[c] = ""
        out.append(r)
    return out


def sync(master: list[dict], staged: list[dict], spec: DatasetSpec):
    """New master, counts and the deleted rows of one snapshot."""
    snap = first_per_key(staged, spec)
    held = {match_key(m, spec) for m in master}
    new, deleted = [], []
    counts = dict(deleted=0, matched=0, changed=0, inserted=0)
    for m in master:
        s = snap.get(match_key(m, spec))
        if s is None:
            counts["deleted"] += 1
            deleted.append(m)
            continue
        counts["matched"] += 1
        row = dict(m)
        for c in spec.overwritten:
            row[c] = s.get(c)
        if any(row[c] != m[c] for c in spec.overwritten):
            counts["changed"] += 1
        new.append(row)
    for k, s in snap.items():
        if k in held:
            continue
        counts["inserted"] += 1
        row = {}
        for c in spec.columns:
            if c.name in spec.staff and not (spec.new_row_annotations == "staged" and c.name in s):
                row[c.name] = "" if c.dtype == "string" else None
            else:
                row[c.name] = s.get(c.name)
        new.append(row)
    counts["rows_after"] = len(new)
    return new, counts, deleted


def replay(master: list[dict], staged: list[dict], spec: DatasetSpec, orders: list[tuple[int, str]]):
    """Apply every file in order; stop before an empty one."""
    by_order = {}
    for r in staged:
        by_order.setdefault(r["snapshot_order"], []).append(r)
    state = repair(master, spec) if spec.collation else [dict(m) for m in master]
    history, losses = [], []
    for order, name in sorted(orders):
        rows = by_order.get(order, [])
        if not rows:
            break
        state, counts, deleted = sync(state, rows, spec)
        history.append(dict(counts, snapshot_order=order, file_name=name))
        for d in deleted:
            if (d["note"] not in (None, "")) or d["action_date"] is not None:
                losses.append((name, d))
    return state, history, losses


def sort_key(row: tuple):
    return tuple((v is None, str(v)) for v in row)


def as_tuples(rows, cols):
    return sorted((tuple(r[c] for c in cols) for r in rows), key=sort_key)
