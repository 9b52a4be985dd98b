"""A plain-Python, one-row-at-a-time model of the import, used to check the
set-based Spark plan. It reads the same Parquet tables with pyarrow and walks
batches, groups and rows in order, keeping the catalog in dictionaries.
"""

from __future__ import annotations

import datetime as _dt
import os
import re

import pyarrow.parquet as pq

# Python white space (str.isspace): tab to CR, U+001C to space, and the Unicode spaces.
STRIP = "".join(chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680,
                                  *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def normalize(title: str) -> str:
    kept = re.sub(r"[^A-Za-z0-9 \t\n]", "", title.strip(STRIP))
    return re.sub(r"[ \t\n\x0b\x0c\r]+", " ", kept).lower()


def quote(text: str) -> str:
    return text[:17] + "..." if len(text) > 20 else text


def to_int(cell):
    if cell is None or cell.get("kind") is None:
        return None, "Cannot convert a missing cell to an integer"
    kind, text = cell["kind"], cell["text"]
    if kind == "int":
        return int(text), None
    if kind == "bool":
        return (1 if text == "true" else 0), None
    if kind == "float":
        v = float(text)
        if v == int(v):
            return int(v), None
        return None, "Cannot convert floating-point number to integer - it would lose precision"
    if kind == "string":
        if re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
            return int(text.strip(STRIP)), None
        return None, f'Cannot convert "{quote(text)}" to an integer'
    return None, "other"


def to_bool(cell):
    if cell is None or cell.get("kind") is None:
        return None, "Cannot convert a missing cell to a boolean"
    kind, text = cell["kind"], cell["text"]
    if kind in ("int", "float"):
        return float(text) != 0, None
    if kind == "bool":
        return text == "true", None
    if kind == "string":
        word = text.strip(STRIP).lower()
        if word in ("y", "yes", "true", "t"):
            return True, None
        if word in ("", "n", "no", "false", "f"):
            return False, None
        return None, f'Cannot convert value "{quote(word)}" to a boolean'
    return None, "other"


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def cell(row: dict, name: str):
    header = row["header"]
    if name not in header:
        return None
    pos = len(header) - 1 - header[::-1].index(name)
    return row["cells"][pos] if pos < len(row["cells"]) else None


def text_of(row: dict, name: str):
    c = cell(row, name)
    return None if c is None else c["text"]


def parse_listing(text: str):
    """(records, error) of a listing, records as (start, title, body)."""
    lines = [l[:-1] if l.endswith("\r") else l for l in text.split("\n")]
    first = next((i for i, l in enumerate(lines) if l.strip(STRIP)), None)
    if first is None:
        return [], False
    starts = [first] + [i for i in range(first + 1, len(lines)) if lines[i] and lines[i][0] not in STRIP]
    records = []
    for k, s in enumerate(starts):
        end = starts[k + 1] if k + 1 < len(starts) else len(lines)
        m = re.match(r"#[0-9]+[ \t\n\r\f\x0b]+(?:\[[^\]]*\])?[ \t\n\r\f\x0b]*(.*)$", lines[s])
        title = m.group(1).strip(STRIP) if m else ""
        if not title:
            return records, True
        records.append((s + 1, title, "\n".join(lines[s + 2:end]).strip(STRIP)))
    return records, False


def run_import(folder: str, now: _dt.datetime, sources: dict | None = None):
    """Outcomes {(batch, group, row): (status, article_id, reason)} and the final catalog.

    ``sources`` gives the field sources {field: (kind, value)} of groups by their rank.
    """
    articles = {a["id"]: dict(a) for a in read(folder, "articles")}
    types = {t["name"]: t["id"] for t in read(folder, "article_types")}
    cats = {c["name"]: c["id"] for c in read(folder, "categories")}
    venues = {v["abbreviation"]: v["id"] for v in read(folder, "venues") if v["abbreviation"] is not None}
    counters = {c["table_name"]: c["next_id"] for c in read(folder, "id_counters")}
    listings = {f["path"]: parse_listing(f["text"]) for f in read(folder, "abstract_files")}
    files = {}
    for f in read(folder, "document_files"):
        old = files.get(f["path"])
        if old is None or f["modified_at"] > old["modified_at"]:
            files[f["path"]] = f
    sheets = {}
    for r in read(folder, "sheet_rows"):
        if r["row_index"] >= 2:
            sheets.setdefault((r["workbook"], r["sheet"]), {})[r["row_index"]] = r
    groups = {}
    for g in read(folder, "import_groups"):
        groups.setdefault(g["batch_id"], {})[g["group_rank"]] = g
    order = sorted(groups, key=lambda b: (min(g["received_at"] for g in groups[b].values()), b))
    outcomes = {}
    for batch in order:
        gs = groups[batch]
        reason = None
        if any(g["venue_abbreviation"] not in venues for g in gs.values()):
            reason = "unknown venue"
        elif any(g["year"] < 1500 for g in gs.values()):
            reason = "bad year"
        elif any(rank <= 0 for rank in gs):
            reason = "bad group"
        elif any(g["abstracts_path"] is not None and g["abstracts_path"] not in listings for g in gs.values()):
            reason = "missing listing"
        elif any(g["abstracts_path"] is not None and listings[g["abstracts_path"]][1] for g in gs.values()):
            reason = "bad listing"
        accepted = []
        for rank in sorted(gs):
            g = gs[rank]
            chosen = (sources or {}).get(rank, {})

            def sourced(row, field, header):
                kind, value = chosen.get(field, ("column", header))
                return {"kind": "string", "text": value} if kind == "constant" else cell(row, value if kind == "column" else header)

            def sourced_text(row, field, header):
                found = sourced(row, field, header)
                return None if found is None else found["text"]

            rows = sheets.get((g["workbook"], g["papers_sheet"]), {})
            summaries = sheets.get((g["workbook"], g["summaries_sheet"]), {}) if g["summaries_sheet"] else {}
            best_summary = {}
            for idx in sorted(summaries):
                t = text_of(summaries[idx], "TITLE")
                if t is not None:
                    best_summary[normalize(t)] = text_of(summaries[idx], "SUMMARY") or ""
            bodies = {}
            if g["abstracts_path"] in listings:
                for start, title, body in listings[g["abstracts_path"]][0]:
                    bodies[normalize(title)] = body
            for idx in sorted(rows):
                row = rows[idx]
                key = (batch, rank, idx)
                if reason:
                    outcomes[key] = ("failed_batch", None, reason)
                    continue
                stem = sourced_text(row, "downloaded_as", "DOWNLOADED_AS") or None
                pdf = None
                if stem:
                    name = stem if stem.endswith(".pdf") else stem + ".pdf"
                    pdf = next((f"{d}/{name}" for d in g["content_dirs"] if f"{d}/{name}" in files), None)
                content = ""
                if pdf:
                    data = files[pdf]["content"]
                    try:
                        content = data.decode("utf-8") if data else ""
                    except UnicodeDecodeError:
                        content = ""
                title = sourced_text(row, "title", "TITLE")
                tkey = None if title is None else normalize(title)
                abstract, summary = bodies.get(tkey, ""), best_summary.get(tkey, "")
                if chosen.get("summary", ("",))[0] == "row":
                    summary = (text_of(summaries[idx], "SUMMARY") if idx in summaries else None) or ""
                lines = content.split("\n")
                for field, (kind, value) in chosen.items():
                    if kind == "line":
                        line = lines[int(value) - 1] if int(value) <= len(lines) else ""
                        title, abstract, summary = (line if field == f else old for f, old in
                                                    (("title", title), ("abstract", abstract), ("summary", summary)))
                    elif field in ("abstract", "summary") and kind in ("constant", "column"):
                        given = sourced_text(row, field, value) or ""
                        abstract, summary = (given if field == f else old for f, old in (("abstract", abstract), ("summary", summary)))
                priority, perr = to_int(sourced(row, "priority", "PRIORITY"))
                is_read, berr = to_bool(sourced(row, "is_read", "IS_READ"))
                type_name = sourced_text(row, "type_name", "TYPE") or ""
                cat_name = sourced_text(row, "category_name", "AREA") or ""
                if title not in (None, "") and perr is None:
                    for table, names in (("article_types", types), ("categories", cats)):
                        name = type_name if table == "article_types" else cat_name
                        if name not in names:
                            names[name] = counters[table]
                            counters[table] += 1
                missing = [f for f, bad in (("title", title in (None, "")), ("year", not g["year"]),
                                            ("venue", not venues.get(g["venue_abbreviation"]))) if bad]
                if perr or berr or missing:
                    outcomes[key] = ("rejected", None, perr or berr or ", ".join(missing))
                    continue
                accepted.append((key, {
                    "title": title, "abstract": abstract, "content": content, "year": g["year"],
                    "priority": priority, "downloaded_as": stem, "pdf_file": pdf,
                    "summary": summary, "is_read": is_read,
                    "article_type_id": types[type_name], "category_id": cats[cat_name],
                    "venue_id": venues[g["venue_abbreviation"]],
                }))
        # Merge the batch: keys see the catalog as it was after earlier batches.
        by_key = {}
        for key, fields in accepted:
            by_key.setdefault((normalize(fields["title"]), fields["year"], fields["venue_id"]), []).append((key, fields))
        stamp = now.replace(microsecond=0)
        matches = {}
        for a in articles.values():
            matches.setdefault((a["normalized_title"], a["year"], a["venue_id"]), []).append(a["id"])
        for nat in sorted(by_key, key=lambda k: by_key[k][0][0][1:]):
            rows = by_key[nat]
            held = matches.get(nat, [])
            last = rows[-1][1]
            if len(held) >= 2:
                for key, _ in rows:
                    outcomes[key] = ("ambiguous", None, None)
                continue
            if not held:
                new_id = counters["articles"]
                counters["articles"] += 1
                articles[new_id] = {"id": new_id, "created_at": stamp, "last_indexed_at": None}
                status, target = "inserted", new_id
            else:
                status, target = "updated", held[0]
            articles[target].update(last)
            articles[target]["normalized_title"] = normalize(last["title"])
            articles[target]["last_updated_at"] = stamp
            for key, _ in rows:
                outcomes[key] = (status, target, None)
    return outcomes, articles, types, cats, counters
