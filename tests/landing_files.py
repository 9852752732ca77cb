"""Write small landing TSV files for the tests (all values are made up for the tests)."""

from __future__ import annotations

import csv
import io
import os

STANDARD = [
    "PostingId", "Title", "City", "Location", "Microlocation", "PostingDate", "Price", "Street", "Type", "Rooms",
    "Area", "Poster", "Heating", "Furnished", "Floor", "FloorTotal", "PaymentType", "Additional", "Other", "Description",
]


def listing(posting_id, location="Opština Vračar", posting_date="02.03.2026. u 09:00", price="500 €", additional="[]", other="[]", **extra):
    """One record as a dict of header name to text; NULL is None."""
    row = {c: None for c in STANDARD}
    row.update(
        PostingId=None if posting_id is None else str(posting_id),
        Title=f"Stan {posting_id}",
        City="Beograd",
        Location=location,
        PostingDate=posting_date,
        Price=price,
        Type="Stan",
        Rooms="2.0",
        Area="45,5 m2",
        FloorTotal="5",
        Additional=additional,
        Other=other,
        Description="Lep stan.",
    )
    row.update(extra)
    return row


def write_tsv(path: str, rows: list[dict], header: list[str] | None = None, mtime: float | None = None) -> str:
    """A UTF-8 TSV file with ``header`` (names matched case-insensitively to the row keys)."""
    header = header or STANDARD
    buf = io.StringIO()
    out = csv.writer(buf, delimiter="\t", quotechar='"', doublequote=True, lineterminator="\n")
    buf.write("\t".join(header) + "\n")
    for r in rows:
        lower = {k.lower(): v for k, v in r.items()}
        out.writerow(["" if lower.get(h.lower()) is None else lower[h.lower()] for h in header])
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(buf.getvalue())
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path
