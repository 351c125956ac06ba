"""Plain-Python serial versions of the order-dependent jobs, used as brute-force answers in tests."""

from __future__ import annotations

import datetime as dt

import pandas as pd


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def dims(data_dir: str) -> dict[tuple[str, str], int]:
    d = read(data_dir, "dimension_entry")
    return {(k, n): int(i) for i, k, n in zip(d["id"], d["kind"], d["name"])}


def commands(data_dir: str, action: str) -> list[dict]:
    log = read(data_dir, "request_log")
    log = log[log["action"] == action].drop_duplicates("seq").sort_values("seq")
    return log.to_dict("records")


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else v


def add_months(ts: dt.datetime, n: int) -> dt.datetime:
    y, m = divmod(ts.month - 1 + n, 12)
    year, month = ts.year + y, m + 1
    import calendar
    day = min(ts.day, calendar.monthrange(year, month)[1])
    return ts.replace(year=year, month=month, day=day)


def serial_rentals(data_dir: str) -> tuple[dict[int, tuple], dict[int, set]]:
    """Admission decided one command at a time; returns outcomes by seq and the free items per pool."""
    person = read(data_dir, "person")
    st = person[person["student_id"].notna()].copy()
    st["pin"] = st["personal_identity_number"].str.rstrip(" ")
    by_pin = st.groupby("pin")["student_id"].agg(["count", "max"])
    pins = {p: int(r["max"]) for p, r in by_pin.iterrows() if r["count"] == 1}
    cfg = read(data_dir, "system_configuration")
    cfg = dict(zip(cfg["config_key"], cfg["config_value"]))
    limit, months = cfg.get("max_rentables_per_student"), cfg.get("lease_duration_months")
    rentals = read(data_dir, "rentals")
    open_r = rentals[rentals["return_time"].isna()]
    held = open_r.groupby("student_id").size().to_dict()
    busy = set(open_r["rentable_instrument_id"].astype(int))
    items = read(data_dir, "rentable_instrument")
    pools: dict[tuple, list] = {}
    for i, ins, br in zip(items["id"], items["instrument_id"], items["brand_id"]):
        if pd.isna(br) or int(i) in busy:
            continue
        pools.setdefault((int(ins), int(br)), []).append(int(i))
    free_at_start = {k: set(v) for k, v in pools.items()}
    d = dims(data_dir)
    out = {}
    for r in commands(data_dir, "rent_instrument"):
        pin = _none(r["pin"])
        s = pins.get(pin.rstrip(" ")) if pin is not None else None
        ins = d.get(("instrument", r["instrument"])) if _none(r["instrument"]) is not None else None
        br = d.get(("brand", r["brand"])) if _none(r["brand"]) is not None else None
        if s is None:
            out[r["seq"]] = ("rejected", "unknown_student", None, ins, br, None, None)
            continue
        pool = pools.get((ins, br), [])
        if limit is not None and held.get(s, 0) >= limit:
            out[r["seq"]] = ("rejected", "quota", s, ins, br, None, None)
        elif not pool:
            out[r["seq"]] = ("rejected", "stock", s, ins, br, None, None)
        elif months is None:
            out[r["seq"]] = ("rejected", "no_lease", s, ins, br, None, None)
        else:
            pool.pop()
            held[s] = held.get(s, 0) + 1
            t = r["received_at"].to_pydatetime()
            out[r["seq"]] = ("accepted", None, s, ins, br, t, add_months(t, int(months)))
    return out, free_at_start
