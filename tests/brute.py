"""Plain-Python statements of what the jobs return, row by row.

Slow and single-threaded on purpose: each follows the written rules as
directly as possible, so a test can compare a Spark plan with it.
"""

from __future__ import annotations

import json

from rollbook.sources.tables import LISTINGS_TABLE

DECODER = json.JSONDecoder()
FIELDS = ("name", "title", "office", "address", "phone")


def as_text(value):
    """A JSON value read as a text column: strings as is, null as None,
    anything else as its JSON text."""
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def listing(record: dict) -> tuple:
    def nested(key, inner):
        parent = record.get(key)
        return as_text(parent.get(inner)) if isinstance(parent, dict) else None
    return (as_text(record.get("name")), as_text(record.get("jobTitle")),
            nested("worksFor", "name"), nested("address", "streetAddress"),
            as_text(record.get("telephone")))


def _reject_constant(name):
    raise ValueError(name)


STRICT = json.JSONDecoder(parse_constant=_reject_constant)


def embedded_array(html, status_code, value_name="employees"):
    """(status, array or None) of one page."""
    if html is None or status_code is None or status_code >= 400:
        return "fetch_error", None
    at = html.find(f'.value("{value_name}",')
    if at < 0:
        return "no_marker", None
    start = html.find("[", at)
    if start < 0:
        return "no_array", None
    try:
        value, _ = STRICT.raw_decode(html, start)
    except ValueError:
        return "malformed", None
    return "ok", value


def extraction_status(pages):
    out = []
    for p in pages:
        status, items = embedded_array(p["html"], p["status_code"])
        out.append((p["page_id"], p["snapshot_id"], status, len(items) if status == "ok" else 0))
    return out


def page_listings(pages):
    out = []
    for p in pages:
        status, items = embedded_array(p["html"], p["status_code"])
        if status != "ok":
            continue
        for pos, item in enumerate(items):
            record = item if isinstance(item, dict) else {}
            out.append((p["snapshot_id"], p["page_id"], pos) + listing(record))
    return out


def offices(pages):
    out = []
    for p in pages:
        status, items = embedded_array(p["html"], p["status_code"], "offices")
        if status != "ok":
            continue
        for pos, item in enumerate(items):
            name = as_text(item.get("name")) if isinstance(item, dict) else None
            out.append((p["page_id"], p["snapshot_id"], pos, name))
    return out


def elements(pages, value_name="employees"):
    """(page_id, element_pos, parsed element)."""
    out = []
    for p in pages:
        status, items = embedded_array(p["html"], p["status_code"], value_name)
        if status != "ok":
            continue
        for pos, item in enumerate(items):
            out.append((p["page_id"], pos, item))
    return out


def json_line(body):
    """('blank' | 'invalid' | 'scalar' | 'object' | 'array', value)."""
    if body is None or body.strip() == "":
        return "blank", None
    try:
        value = STRICT.decode(body)
    except ValueError:
        return "invalid", None
    if isinstance(value, dict):
        return "object", value
    if isinstance(value, list):
        return "array", value
    return "scalar", value


def json_listings(lines):
    out = []
    for line in {(r["snapshot_id"], r["line_no"]): r for r in lines}.values():
        kind, value = json_line(line["body"])
        records = [(0, value)] if kind == "object" else \
            list(enumerate(value)) if kind == "array" else []
        for pos, record in records:
            if isinstance(record, dict):
                out.append((line["snapshot_id"], line["line_no"], pos) + listing(record))
    return out


def json_errors(lines):
    out = set()
    for line in lines:
        kind, _ = json_line(line["body"])
        if kind in ("invalid", "scalar"):
            out.add((line["snapshot_id"], line["line_no"], line["body"]))
    return sorted(out)


HEADER = "name,title,office,address,phone"


def csv_records(lines):
    """(good rows, errors) of CSV files given as (snapshot_id, line_no, line)."""
    files = {}
    for snapshot_id, line_no, line in set(lines):
        files.setdefault(snapshot_id, {})[line_no] = line
    good, bad = [], []
    for snapshot_id, by_no in files.items():
        numbered = sorted(by_no.items())
        texts = []
        for line_no, line in numbered:
            text = line[:-1] if line.endswith("\r") else line
            if line_no == 1 and text.startswith("﻿"):
                text = text[1:]
            texts.append((line_no, line, text))
        i = 0
        while i < len(texts):
            line_no, raw, text = texts[i]
            if text == "" or text == HEADER:
                i += 1
                continue
            fields, reason = [], None
            field, quoted, closed, pos = "", False, False, 0
            buffer, started = text, False
            consumed = i
            while True:
                if pos >= len(buffer):
                    if quoted and not closed:
                        if consumed + 1 < len(texts):
                            consumed += 1
                            field += "\n"
                            buffer, pos = texts[consumed][2], 0
                            continue
                        reason = "unclosed_quote"
                        break
                    fields.append((field, quoted))
                    break
                ch = buffer[pos]
                if quoted and not closed:
                    if ch == '"':
                        if pos + 1 < len(buffer) and buffer[pos + 1] == '"':
                            field += '"'
                            pos += 2
                            continue
                        closed = True
                        pos += 1
                        continue
                    field += ch
                    pos += 1
                    continue
                if ch == ",":
                    fields.append((field, quoted))
                    field, quoted, closed, started = "", False, False, False
                    pos += 1
                    continue
                if closed:
                    reason = reason or "bad_quote"
                    pos += 1
                    continue
                if ch == '"':
                    if field == "" and not started:
                        quoted = True
                        started = True
                        pos += 1
                        continue
                    reason = reason or "bad_quote"
                field += ch
                started = True
                pos += 1
            if reason == "unclosed_quote":
                bad.append((snapshot_id, line_no, raw, "unclosed_quote"))
                break
            if reason is None and len(fields) != 5:
                reason = "field_count"
            if reason:
                bad.append((snapshot_id, line_no, raw, reason))
            else:
                values = tuple(None if v == "" else v for v, _ in fields)
                good.append((snapshot_id, line_no) + values)
            i = consumed + 1
    return good, bad


# ---- employee models -----------------------------------------------------

# The characters SQL TRIM strips; tabs and line breaks are not among them.
SPACES = "              " \
         "  　"


def clean_text(value):
    if value is None:
        return None
    value = value.strip(SPACES)
    return value or None


def clean_phone(value, mode="digits"):
    text = (value or "").strip(SPACES)
    if mode == "digits":
        text = "".join(ch for ch in text if "0" <= ch <= "9")
    else:
        first = next((i for i, ch in enumerate(text) if not "0" <= ch <= "9"), None)
        if first is not None:
            text = text[:first] + text[first + 1:]
    return text or None


def run_times(manifests):
    out = {}
    for m in manifests:
        s = m["snapshot_id"]
        out[s] = m["run_ts"] if s not in out else min(out[s], m["run_ts"])
    return out


def all_listings(tables):
    """(snapshot_id, name, title, office, address, phone, listed_at) of every route."""
    out = [(r["snapshot_id"], r["name"], r["title"], r["office"], r["address"], r["phone"],
            r["observed_at"]) for r in tables[LISTINGS_TABLE]]
    fetched = {p["page_id"]: p["fetched_at"] for p in tables["directory_pages"]}
    out += [(s, *fields, fetched[page]) for s, page, _, *fields in
            page_listings(tables["directory_pages"])]
    out += [(s, *fields, None) for s, _, _, *fields in json_listings(tables["record_json"])]
    lines = [(r["snapshot_id"], r["line_no"], r["line"]) for r in tables["csv_lines"]]
    out += [(s, *fields, None) for s, _, *fields in csv_records(lines)[0]]
    return out


def staged(listings, runs, mode="digits"):
    """(snapshot_id, employee_name, job_title, office, address, phone_digits,
    transformed_at, listed_at) of every listing."""
    return [(s, clean_text(n), clean_text(t), clean_text(o), clean_text(a), clean_phone(p, mode),
             runs.get(s), seen) for s, n, t, o, a, p, seen in listings]


def _nulls_last(value):
    return (value is None, "" if value is None else value)


def dimension(stg):
    """One row per (snapshot, name, phone) of the valid rows: latest listing,
    then title, office and address ascending with nulls last."""
    best = {}
    for row in stg:
        s, name, title, office, address, phone, ts, seen = row
        if None in (name, title, office, phone) or len(phone) < 10:
            continue
        rank = ((seen is None, -(seen.timestamp() if seen else 0)),
                _nulls_last(title), _nulls_last(office), _nulls_last(address))
        k = (s, name, phone)
        if k not in best or rank < best[k][0]:
            best[k] = (rank, row[:7])
    return [v[1] for v in best.values()]


def _groups(rows, key):
    out = {}
    for r in rows:
        out.setdefault(key(r), []).append(r)
    return out


def by_office(dim):
    return [(s, o, len(rs), len({r[2] for r in rs if r[2] is not None}),
             min(r[6] for r in rs), max(r[6] for r in rs))
            for (s, o), rs in _groups(dim, lambda r: (r[0], r[3])).items()]


def by_title(dim):
    return [(s, t, len(rs), len({r[3] for r in rs if r[3] is not None}),
             min(r[6] for r in rs), max(r[6] for r in rs))
            for (s, t), rs in _groups(dim, lambda r: (r[0], r[2])).items()]


def kpis(dim):
    from decimal import ROUND_HALF_UP, Decimal
    out = []
    for s, rs in _groups(dim, lambda r: r[0]).items():
        mean = sum(len(r[5]) for r in rs) / len(rs)
        out.append((s, len(rs), len({r[3] for r in rs}), len({r[2] for r in rs}),
                    len({r[4] for r in rs if r[4] is not None}),
                    float(Decimal(repr(mean)).quantize(Decimal("0.1"), ROUND_HALF_UP)),
                    max(r[6] for r in rs)))
    return out


def top(mart, k):
    """(snapshot_id, rank, key, employee_count) of the k largest groups."""
    out = []
    for s, rs in _groups(mart, lambda r: r[0]).items():
        ranked = sorted(rs, key=lambda r: (-r[2], _nulls_last(r[1])))[:k]
        out += [(s, i + 1, r[1], r[2]) for i, r in enumerate(ranked)]
    return out


def schema_paths(lines):
    """{field path: [records carrying it, JSON null values]} of the person
    records (objects of object lines and of array lines), nested objects
    walked with dotted paths."""
    counts = {}

    def walk(obj, parent):
        for k, v in obj.items():
            path = f"{parent}.{k}" if parent else k
            seen = counts.setdefault(path, [0, 0])
            seen[0] += 1
            seen[1] += v is None
            if isinstance(v, dict):
                walk(v, path)

    for line in {(r["snapshot_id"], r["line_no"]): r for r in lines}.values():
        kind, value = json_line(line["body"])
        records = [value] if kind == "object" else \
            [v for v in value if isinstance(v, dict)] if kind == "array" else []
        for record in records:
            walk(record, "")
    return counts


def catalog(offices):
    """{name: catalog row} keeping the latest update, then the larger id."""
    best = {}
    for o in offices:
        if o["name"] is None:
            continue
        rank = (o["updated_at"] is not None, o["updated_at"] or 0, o["office_id"])
        if o["name"] not in best or rank > best[o["name"]][0]:
            best[o["name"]] = (rank, o)
    return {name: v[1] for name, v in best.items()}


def by_office_kind(office_mart, names):
    out = {}
    for s, office, count, *_ in office_mart:
        kind = names[office]["kind"] if office in names else None
        seen = out.setdefault((s, kind), [0, 0])
        seen[0] += 1
        seen[1] += count
    return [(s, k, n, c) for (s, k), (n, c) in out.items()]
