"""A brute-force, load-by-load model of the table loads, in plain Python.

Each function applies loads one at a time to a list of dict rows, exactly as the load rules are
stated, with no windows or joins.  Tests compare the Spark one-pass loads with it on small
tables, so it favours obviousness over speed.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

OPEN = dt.datetime(9999, 12, 31)
MS = dt.timedelta(milliseconds=1)
DAY = dt.timedelta(days=1)


def freeze(v):
    if isinstance(v, dict):
        return tuple(sorted((k, freeze(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(freeze(x) for x in v)
    return v


def row_id(row: dict, columns) -> tuple:
    return tuple(freeze(row[c]) for c in columns)


def midnight(t: dt.datetime) -> dt.datetime:
    return dt.datetime(t.year, t.month, t.day)


def split_loads(rows, columns, time_column, by_day=False):
    """[(load_id, distinct rows)] in time order; exact repeats removed within a load."""
    groups = defaultdict(dict)
    for r in rows:
        t = r[time_column]
        if t is None:
            continue
        lid = midnight(t) if by_day else t
        groups[lid][row_id(r, columns)] = r
    return [(lid, list(groups[lid].values())) for lid in sorted(groups)]


def key_of(row, keys):
    k = tuple(row[c] for c in keys)
    return None if any(v is None for v in k) else k


def clean_load(batch, keys):
    """(rows by key for non-conflicting keys, set of all non-NULL keys, NULL-key rows)."""
    by_key = defaultdict(list)
    nulls = []
    for r in batch:
        k = key_of(r, keys)
        if k is None:
            nulls.append(r)
        else:
            by_key[k].append(r)
    clean = {k: v[0] for k, v in by_key.items() if len(v) == 1}
    return clean, set(by_key), nulls


def changed(a, b):
    return a is not None and b is not None and a != b


def scd2(rows, columns, keys, time_column, mode="day", now=None, by_day=None, hash_column="meta_row_hash"):
    if by_day is None:
        by_day = mode == "half_open"
    target = []
    for lid, batch in split_loads(rows, columns, time_column, by_day):
        n = lid if now is None else now
        vf = midnight(lid) if mode == "day" else lid
        close = midnight(lid) - DAY if mode == "day" else (lid - MS if mode == "millis" else lid)
        clean, _, nulls = clean_load(batch, keys)
        current = {key_of(r, keys): r for r in target if r["meta_is_current"] == 1 and key_of(r, keys) is not None}
        for k, r in clean.items():
            c = current.get(k)
            if c is None or changed(c[hash_column], r[hash_column]):
                if c is not None:
                    c["meta_is_current"] = 0
                    c["meta_valid_to"] = close
                target.append(dict(r, meta_exec_date=n, meta_valid_from=vf, meta_valid_to=OPEN, meta_is_current=1))
        for r in nulls:
            target.append(dict(r, meta_exec_date=n, meta_valid_from=vf, meta_valid_to=OPEN, meta_is_current=1))
    return target


def scd1(rows, columns, keys, time_column, now=None, hash_column="meta_row_hash"):
    target = []
    index = {}
    for lid, batch in split_loads(rows, columns, time_column):
        n = lid if now is None else now
        clean, _, nulls = clean_load(batch, keys)
        for k, r in clean.items():
            c = index.get(k)
            if c is None:
                new = dict(r, meta_exec_date=n)
                index[k] = new
                target.append(new)
            elif changed(c[hash_column], r[hash_column]):
                c.update(r)
                c["meta_exec_date"] = n
        for r in nulls:
            target.append(dict(r, meta_exec_date=n))
    return target


def soft_delete(
    rows, columns, keys, time_column, now=None, strategy="same_day", reopen=False, hash_column="meta_row_hash",
    conflicts_present=True,
):
    target = []
    for lid, batch in split_loads(rows, columns, time_column):
        n = lid if now is None else now
        clean, present, nulls = clean_load(batch, keys)
        if not conflicts_present:
            present = set(clean)
        flag1 = {}
        for r in target:
            k = key_of(r, keys)
            if k is not None and r["meta_is_current"] == 1:
                flag1[k] = r
        for k, r in clean.items():
            c = flag1.get(k)
            if c is None:
                target.append(dict(r, meta_exec_date=n, meta_valid_from=lid, meta_valid_to=OPEN, meta_is_current=1))
            elif c["meta_valid_to"] == OPEN:
                if changed(c[hash_column], r[hash_column]):
                    c["meta_is_current"] = 0
                    c["meta_valid_to"] = lid - MS
                    target.append(dict(r, meta_exec_date=n, meta_valid_from=lid, meta_valid_to=OPEN, meta_is_current=1))
            elif reopen:
                c["meta_is_current"] = 0
                target.append(dict(r, meta_exec_date=n, meta_valid_from=lid, meta_valid_to=OPEN, meta_is_current=1))
        for k, c in flag1.items():
            if k in present or c["meta_valid_to"] != OPEN:
                continue
            if c["meta_exec_date"] is not None and c["meta_exec_date"] < lid:
                c["meta_valid_to"] = lid - DAY if strategy == "day_before" else lid - MS
                c["meta_exec_date"] = n
        for r in nulls:
            target.append(dict(r, meta_exec_date=n, meta_valid_from=lid, meta_valid_to=OPEN, meta_is_current=1))
    return target


def gold_upsert(rows, columns, keys, time_column, by_day=False, hash_column="meta_row_hash", flag_column="meta_is_last_move"):
    cols = [c for c in columns if c != flag_column]
    picked = [{c: r[c] for c in cols} for r in rows if r[flag_column] == "Y"]
    target = {}
    for lid, batch in split_loads(picked, cols, time_column, by_day):
        clean, _, _ = clean_load(batch, keys)
        for k, r in clean.items():
            c = target.get(k)
            if c is None:
                target[k] = dict(r, meta_created_at=lid, meta_updated_at=None)
            elif changed(c[hash_column], r[hash_column]):
                c.update(r)
                c["meta_updated_at"] = lid
    return list(target.values())


def content_keyed(rows, columns, time_column):
    business = [c for c in columns if not c.startswith("meta")]
    target = []
    for lid, _ in split_loads(rows, columns, time_column, by_day=True):
        batch = [r for r in rows if r[time_column] is not None and midnight(r[time_column]) == lid]
        contents = {row_id(r, business) for r in batch}
        for c in target:
            if c["meta_is_current"] == 1 and row_id(c, business) in contents:
                c["meta_is_current"] = 0
                c["meta_valid_to"] = lid
        for r in batch:
            target.append(dict(r, meta_exec_date=lid, meta_valid_from=lid, meta_valid_to=OPEN, meta_is_current=1))
    return target


def snapshot(rows, columns, time_column):
    target = []
    for lid, _ in split_loads(rows, columns, time_column):
        for c in target:
            c["meta_is_current"] = 0
        for r in rows:
            if r[time_column] == lid:
                target.append(dict(r, meta_exec_date=lid, meta_is_current=1, meta_created_at=lid))
    return target


def as_bag(rows, columns):
    """Rows as a sorted list of tuples, for order-insensitive comparison."""
    return sorted((row_id(r, columns) for r in rows), key=repr)
