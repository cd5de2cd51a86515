"""Python reference implementations of queries that SQL cannot express, favoring clarity over speed.

Each public function takes a data directory and returns the rows of the query of the same name.
"""

import csv
import gzip
import hashlib
import io
import itertools
import re
import tarfile
import zipfile
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from html.parser import HTMLParser
from operator import itemgetter

import numpy as np

from quayline import schemas
from quayline.functions.values import MISSING_TOKENS, OUTLIER_MARKER
from quayline.schemas import names
from tests.support import read_table_rows


def _group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def _parse_timestamp(text, fmt="%d/%m/%Y %H:%M:%S", digit_mask="00/00/0000 00:00:00"):
    if text is None or re.sub("[0-9]", "0", text) != digit_mask:
        return None
    try:
        return datetime.strptime(text, fmt)
    except ValueError:
        return None


def _parse_positive_number(text):
    if text and re.fullmatch("[0-9]{1,12}(,[0-9]{1,6})?", text):
        return Decimal(text.replace(",", ".")) or None
    return None


def _cast_value(text, kind):
    if text is None or kind == "string":
        return text
    if kind == "timestamp_ntz":
        return _parse_timestamp(text, "%Y-%m-%dT%H:%M:%S.%f", "0000-00-00T00:00:00.000")
    if kind == "boolean":
        return {"true": True, "false": False}.get(text)
    return (
        int(text)
        if re.fullmatch("[0-9]{4}" if kind == "int" else "[0-9]{1,18}", text)
        else None
    )


class _PageParser(HTMLParser):
    def __init__(self, html):
        super().__init__(convert_charrefs=False)
        self.menu = ""
        self.links = []
        self._in_menu = False
        self._in_link = False
        self.feed((html or "").replace("&", "\0"))
        self.close()
        self.links = [
            (h.replace("\0", "&"), t.replace("\0", "&").strip()) for h, t in self.links
        ]
        self.years = [
            token.strip() for token in re.split("[,\r\n]", self.menu) if token.strip()
        ]

    def handle_starttag(self, tag, attrs):
        self.menu += "\n" * self._in_menu
        if tag == "select":
            self.menu, self._in_menu = "", True
        if tag == "a":
            hrefs = [value or "" for name, value in attrs if name == "href"]
            self.links += [[href, ""] for href in hrefs[:1]]
            self._in_link = bool(hrefs)

    def handle_endtag(self, tag):
        self.menu += "\n" * self._in_menu
        self._in_menu &= tag != "select"
        self._in_link &= tag != "a"

    def handle_data(self, data):
        self.menu += data * self._in_menu
        if self._in_link:
            self.links[-1][1] += data


def page_year_options(data_dir):
    for page in read_table_rows(data_dir, "download_pages"):
        for position, token in enumerate(_PageParser(page["html"]).years, 1):
            yield page["page_id"], position, token, position <= 2


def page_links(data_dir):
    for page in read_table_rows(data_dir, "download_pages"):
        for position, (href, text) in enumerate(_PageParser(page["html"]).links, 1):
            year_match = text.lower() == "clique aqui." and re.search(
                r"txt/([0-9]{4})\.zip\Z", href
            )
            yield page["page_id"], position, href, text, (
                int(year_match[1]) if year_match else None
            )


def archive_manifest(data_dir):
    for page in read_table_rows(data_dir, "download_pages"):
        parsed = _PageParser(page["html"])
        download_urls = [
            href for href, text in parsed.links if text.lower() == "clique aqui."
        ]
        for year in set(parsed.years[:2]):
            for href in [
                href for href in download_urls if href.endswith(f"txt/{year}.zip")
            ][:1]:
                yield page["page_id"], year, href, href[-8:]


def _unpack_download(download):
    url = download["url"]
    content = download["file_bytes"]
    if download["http_status"] != 200:
        return "http_error", None
    if not url.endswith((".zip", ".tar", ".tar.gz")):
        return "unsupported", None
    try:
        if url.endswith(".zip"):
            archive = zipfile.ZipFile(io.BytesIO(content))
            return "good", {
                e.filename: archive.read(e)
                for e in archive.infolist()
                if not e.is_dir()
            }
        content = gzip.decompress(content) if url.endswith(".gz") else content
        archive = tarfile.open(fileobj=io.BytesIO(content), mode="r:")
        return "good", {
            e.name: archive.extractfile(e).read() for e in archive if e.isfile()
        }
    except Exception:
        return "corrupt", None


def _read_downloads(data_dir):
    """Return all downloads ordered by fetch time and ID, with `verdict` and `members` added."""
    rows = read_table_rows(data_dir, "archive_downloads")
    unpacked = (
        row | dict(zip(["verdict", "members"], _unpack_download(row))) for row in rows
    )
    return sorted(unpacked, key=lambda row: (row["fetched_at"], row["download_id"]))


def _get_valid_downloads(data_dir):
    return [
        download
        for download in _read_downloads(data_dir)
        if download["verdict"] == "good"
    ]


def _get_latest_downloads(data_dir, listed_only=False, max_fetch_year=9999):
    manifest_urls = {row[2] for row in archive_manifest(data_dir)}
    fetched = (
        d
        for d in _get_valid_downloads(data_dir)
        if d["fetched_at"].year <= max_fetch_year
    )
    candidates = (d for d in fetched if not listed_only or d["url"] in manifest_urls)
    return list({(d["site"], d["ano_pasta"]): d for d in candidates}.values())


def _sizes(download):
    members = download["members"]
    return (
        (None, None)
        if members is None
        else (len(members), sum(map(len, members.values())))
    )


def _lines(content):
    lines = re.split("\r?\n", content.decode("utf-8-sig", "replace"))
    return lines if lines[-1] else lines[:-1]


def _split_header_and_rows(content):
    """Parse a CSV file into its header and data rows. The header is None if the file is empty."""
    escaped_lines = (line.replace("\r", "\1") for line in _lines(content) if line)
    rows = [
        [cell.replace("\1", "\r") for cell in row]
        for row in csv.reader(escaped_lines, delimiter=";")
    ]
    return (rows[0], rows[1:]) if rows else (None, [])


def _parse_records(content, layout):
    header, rows = _split_header_and_rows(content)
    for row in rows:
        padded = zip(header, itertools.chain(row, itertools.repeat("")))
        cells = {name.lower(): cell for name, cell in reversed(list(padded))}
        yield {
            f.name: _cast_value(cells.get(f.header.lower()) or None, f.type)
            for f in layout
        }


def _parse_cargo_records(download):
    return _parse_records(
        download["members"].get(f"{download['ano_pasta']}Carga.txt", b""), schemas.CARGO
    )


def download_audit(data_dir):
    latest_ids = {
        download["download_id"] for download in _get_latest_downloads(data_dir)
    }
    for d in _read_downloads(data_dir):
        yield d["download_id"], d["verdict"], *_sizes(d), d["download_id"] in latest_ids


def site_delivery_health(data_dir):
    for site, attempts in _group_by(
        _read_downloads(data_dir), lambda d: d["site"]
    ).items():
        successful = [d for d in attempts if d["verdict"] == "good"]
        attempted_years, delivered_years = (
            {d["ano_pasta"] for d in group} for group in (attempts, successful)
        )
        counts = (
            len(attempts),
            len(attempts) - len(successful),
            len(attempted_years - delivered_years),
        )
        last_success_at = successful[-1]["fetched_at"] if successful else None
        yield site, *counts, max(delivered_years, default=None), attempts[-1][
            "fetched_at"
        ], last_success_at


def archive_lines(data_dir):
    for download in _get_valid_downloads(data_dir):
        for name, content in download["members"].items():
            for line_number, line in enumerate(_lines(content), 1):
                yield download["download_id"], name, line_number, line


def ingest_listed_archives(data_dir):
    for d in _get_latest_downloads(data_dir, listed_only=True):
        for name, content in d["members"].items():
            digest = hashlib.sha256(content).hexdigest()
            yield d["site"], d["ano_pasta"], name, d["download_id"], len(
                content
            ), digest


def stream_archive_refresh(data_dir):
    for d in _get_latest_downloads(data_dir):
        yield d["site"], d["ano_pasta"], d["download_id"], d["fetched_at"], *_sizes(d)


def pending_downloads(data_dir):
    pages = {
        page["page_id"]: page for page in read_table_rows(data_dir, "download_pages")
    }
    manifest = sorted(
        archive_manifest(data_dir), key=lambda row: (pages[row[0]]["saved_at"], row[0])
    )
    by_url = _group_by(_read_downloads(data_dir), lambda download: download["url"])
    for key, url in {
        (pages[page_id]["site"], year): url for page_id, year, url, _ in manifest
    }.items():
        last_attempt_at = max(
            (download["fetched_at"] for download in by_url[url]), default=None
        )
        yield *key, url, len(by_url[url]), last_attempt_at, all(
            d["verdict"] != "good" for d in by_url[url]
        )


def year_refresh(data_dir):
    for d in _get_latest_downloads(data_dir):
        for row in _parse_cargo_records(d):
            yield d["site"], d["ano_pasta"], d["download_id"], *row.values()


def delivery_changes(data_dir):
    def build_snapshot(download):
        by_id = _group_by(_parse_cargo_records(download), lambda row: row["id_carga"])
        return {
            key: {(r["cd_mercadoria"], r["peso_bruto"]) for r in by_id[key]}
            for key in by_id
        }

    for downloads in _group_by(
        _get_valid_downloads(data_dir), lambda d: (d["site"], d["ano_pasta"])
    ).values():
        for previous, current in itertools.pairwise(downloads):
            old = build_snapshot(previous)
            new = build_snapshot(current)
            for key in {*old, *new} - {None}:
                if old.get(key) != new.get(key):
                    change_type = (
                        "added"
                        if key not in old
                        else "removed" if key not in new else "changed"
                    )
                    yield current["download_id"], key, previous[
                        "download_id"
                    ], change_type


def _files(data_dir, table="landing_files"):
    return {
        row["file_path"]: row["file_bytes"] for row in read_table_rows(data_dir, table)
    }


def _get_delivered_files(data_dir, listed_only=False, max_fetch_year=9999):
    return {
        f"{d['site']}/{d['ano_pasta']}/{name}": content
        for d in _get_latest_downloads(data_dir, listed_only, max_fetch_year)
        for name, content in d["members"].items()
    }


def _index_subject_files(files):
    """Index the contents of subject files by (root, year, subject)."""
    matches = {
        path: re.fullmatch(r"([^/]*)/([0-9]{4})/\2(\w+)\.txt", path) for path in files
    }
    return {
        (match[1], int(match[2]), match[3]): files[path]
        for path, match in matches.items()
        if match and match[3] in schemas.SUBJECTS
    }


def _path(root, year, subject):
    return f"{root}/{year}/{year}{subject}.txt"


def _select_recent_years(files):
    keys_by_root = _group_by(
        {key[:2] for key in _index_subject_files(files)}, lambda key: key[0]
    )
    return {
        key for root_keys in keys_by_root.values() for key in sorted(root_keys)[-3:]
    }


def _read_subject_rows(files, subject, layout=None, years=None):
    for (root, year, name), content in _index_subject_files(files).items():
        if name == subject and (years is None or (root, year) in years):
            yield from _parse_records(
                content, layout or schemas.SUBJECT_LAYOUTS[subject]
            )


def _join_subjects(files, left, right, key, extra_fields=()):
    years = _select_recent_years(files)
    matches = _group_by(
        _read_subject_rows(files, right, years=years), lambda row: row[key]
    )
    matches.pop(None, None)
    for row in _read_subject_rows(
        files, left, (*schemas.SUBJECT_LAYOUTS[left], *extra_fields), years
    ):
        for match in matches[row[key]] or [
            dict.fromkeys(names(schemas.SUBJECT_LAYOUTS[right]))
        ]:
            yield match | row


def _build_port_call_rows(files):
    for row in _join_subjects(files, "Atracacao", "TemposAtracacao", "id_atracacao"):
        row |= {name: _parse_timestamp(row[name]) for name in names(schemas.CALL_TIMES)}
        operation_start = row["data_inicio_operacao"]
        row["ano_inicio_operacao"] = operation_start and operation_start.year
        row["mes_inicio_operacao"] = operation_start and f"{operation_start.month:02}"
        yield [row[name] for name in names(schemas.PORT_CALL_FACT)]


def _build_cargo_rows(files, extra_fields=()):
    for row in _join_subjects(
        files, "Carga", "Carga_Conteinerizada", "id_carga", extra_fields
    ):
        row["conteinerizada"] = row["acondicionamento"] == "Conteinerizada"
        row["peso_liquido"] = row[
            "peso_conteinerizado" if row["conteinerizada"] else "peso_bruto"
        ]
        if row["conteinerizada"]:
            row["cd_mercadoria"] = row["cd_mercadoria_conteinerizada"]
        yield [row[name] for name in names((*schemas.CARGO_FACT, *extra_fields))]


def _nullify_sentinels(rows):
    return (
        [None if v in (OUTLIER_MARKER, *MISSING_TOKENS) else v for v in row]
        for row in rows
    )


def year_folders_to_port_calls(data_dir):
    return _build_port_call_rows(_files(data_dir))


def year_folders_to_cargo(data_dir):
    return _build_cargo_rows(_files(data_dir))


def pages_to_warehouse(data_dir):
    return _nullify_sentinels(
        _build_port_call_rows(_get_delivered_files(data_dir, listed_only=True))
    )


def archives_to_warehouse(data_dir):
    return _nullify_sentinels(_build_port_call_rows(_get_delivered_files(data_dir)))


def delivered_cargo_fact(data_dir):
    """Return the rows expected in the cargo output directory after a full pipeline run."""
    return _build_cargo_rows(_get_delivered_files(data_dir))


def exported_and_copied_cargo(data_dir):
    """Yield the cargo rows, with remarks, expected after loading an export and other part files."""
    remark_field = schemas.Field("observacao", "Observação")
    yield from _nullify_sentinels(_build_cargo_rows(_files(data_dir), [remark_field]))
    yield from _load_dataset(data_dir, "carga", (*schemas.CARGO_FACT, remark_field))


def subject_scan_all_years(data_dir):
    return (
        row.values()
        for row in _read_subject_rows(_files(data_dir), "TemposAtracacaoParalisacao")
    )


def union_by_name(data_dir):
    layout = (
        *schemas.as_string_layout(schemas.CARGO),
        schemas.Field("observacao", "Observação"),
    )
    return (
        row.values() for row in _read_subject_rows(_files(data_dir), "Carga", layout)
    )


def union_by_position(data_dir):
    for (_, _, subject), content in _index_subject_files(_files(data_dir)).items():
        header, rows = _split_header_and_rows(content)
        if subject == "Carga_Conteinerizada" and len(header or []) == 3:
            yield from ([cell or None for cell in [*row, "", ""][:3]] for row in rows)


def year_discovery(data_dir):
    files = _files(data_dir)
    subject_counts = Counter(key[:2] for key in _index_subject_files(files))
    recent_years = _select_recent_years(files)
    year_paths = (path for path in files if re.match("[^/]*/[0-9]{4}/", path))
    for key, paths in _group_by(
        year_paths, lambda p: (p.split("/")[0], int(p.split("/")[1]))
    ).items():
        byte_count = sum(len(files[path]) for path in paths)
        yield *key, len(paths), byte_count, subject_counts[key], key in recent_years


def subject_file_coverage(data_dir):
    files = _index_subject_files(_files(data_dir))
    for root, keys in _group_by(files, lambda key: key[0]).items():
        years = range(min(keys)[1], max(keys)[1] + 1)
        for key in itertools.product([root], years, schemas.SUBJECTS):
            header, rows = _split_header_and_rows(files.get(key, b""))
            status = "present" if header else "empty" if key in files else "missing"
            yield *key, _path(*key), status, len(rows) if header else None


def schema_inference(data_dir):
    type_checks = {
        "int": lambda text: re.fullmatch("-?[0-9]{1,18}", text)
        and -(2**31) <= int(text) < 2**31,
        "bigint": lambda text: re.fullmatch("-?[0-9]{1,18}", text),
        "double": lambda text: re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text),
        "boolean": lambda text: text.lower() in ("true", "false"),
    }
    for key, content in _index_subject_files(_files(data_dir)).items():
        header, rows = _split_header_and_rows(content)
        for index, name in enumerate(header or []):
            values = [row[index] for row in rows if index < len(row) and row[index]]
            inferred_type = next(
                (t for t in type_checks if values and all(map(type_checks[t], values))),
                "string",
            )
            loses_leading_zeros = inferred_type != "string" and any(
                re.match("0[0-9]", value) for value in values
            )
            yield _path(*key), index + 1, name, len(
                values
            ), inferred_type, loses_leading_zeros


def header_drift(data_dir):
    headers = {
        key: _split_header_and_rows(content)[0]
        for key, content in _index_subject_files(_files(data_dir)).items()
    }
    normalized_headers = {
        key: list(dict.fromkeys(name.lower() for name in header if name))
        for key, header in headers.items()
        if header
    }
    for keys in _group_by(
        sorted(normalized_headers), lambda key: (key[0], key[2])
    ).values():
        for previous, current in itertools.pairwise(keys):
            old, new = normalized_headers[previous], normalized_headers[current]
            if old != new:
                added, removed = (
                    ";".join(sorted({*a} - {*b})) for a, b in [(new, old), (old, new)]
                )
                reordered = [n for n in new if n in old] != [n for n in old if n in new]
                yield _path(*current), _path(*previous), added, removed, reordered


def curated_file_audit(data_dir):
    for path, content in _files(data_dir, "curated_files").items():
        header, rows = _split_header_and_rows(content)
        if path.count("/") != 2 or not path.endswith(".csv"):
            yield path, "ignored", None, None
        elif content.decode(errors="ignore").encode() != content:
            yield path, "bad_encoding", None, None
        elif header is None:
            yield path, "empty", None, None
        elif any(len(row) > len(header) for row in rows):
            yield path, "long_row", None, None
        else:
            yield path, "accepted", len(rows), sum(
                len(row) < len(header) for row in rows
            )


def _read_accepted_records(data_dir, dataset, layout):
    files = _files(data_dir, "curated_files")
    for path, status, *_ in curated_file_audit(data_dir):
        if status == "accepted" and path.split("/")[1] == dataset:
            yield from _parse_records(files[path], layout)


def _load_dataset(data_dir, dataset, layout):
    return _nullify_sentinels(
        row.values() for row in _read_accepted_records(data_dir, dataset, layout)
    )


def warehouse_load_port_calls(data_dir):
    return _load_dataset(data_dir, "atracacao", schemas.PORT_CALL_FACT)


def stream_warehouse_load(data_dir):
    return warehouse_load_port_calls(data_dir)


def warehouse_load_cargo(data_dir):
    return _load_dataset(data_dir, "carga", schemas.CARGO_FACT)


def column_revisions(data_dir):
    tables = dict(
        atracacao=schemas.CALLS, tempos_atracacao=schemas.DURATIONS, carga=schemas.CARGO
    )
    for table, layout in tables.items():
        key, *columns = names(layout)
        rows = [row for row in read_table_rows(data_dir, table) if row[key] is not None]
        rows.sort(
            key=lambda row: [
                (row[c] is not None, row[c]) for c in ("recebido_em", *columns)
            ]
        )
        first_and_latest = [
            (versions[0], versions[-1])
            for versions in _group_by(rows, itemgetter(key)).values()
        ]
        for column in columns:
            if revised := [
                (old, new)
                for old, new in first_and_latest
                if old[column] != new[column]
            ]:
                null_counts = (
                    sum(row[column] is None for row in side) for side in zip(*revised)
                )
                max_delay = max(
                    b["recebido_em"].date() - a["recebido_em"].date()
                    for a, b in revised
                )
                yield table, column, len(revised), *null_counts, max_delay.days


def _count_movements(data_dir):
    """Build a weighted adjacency map of movement counts between places, excluding self-loops."""
    graph = {}
    for row in read_table_rows(data_dir, "carga"):
        origin = row["origem"]
        destination = row["destino"]
        if None not in (origin, destination) and origin != destination:
            graph.setdefault(origin, Counter())[destination] += 1
            graph.setdefault(destination, Counter())
    return graph


def place_pagerank(data_dir):
    graph = _count_movements(data_dir)
    scores = {place: 1 / len(graph) for place in graph}
    for _ in range(20):
        contributions = Counter()
        for place, targets in graph.items():
            targets = targets or Counter(list(graph))
            per_movement = scores[place] / targets.total()
            contributions.update(
                {target: per_movement * weight for target, weight in targets.items()}
            )
        scores = {
            place: 0.15 / len(graph) + 0.85 * contributions[place] for place in graph
        }
    return scores.items()


def legs_from_main_hub(data_dir):
    graph = _count_movements(data_dir)
    hub = min(graph, key=lambda place: (-graph[place].total(), place), default=None)
    distance, queue = {hub: 0}, [hub]
    for place in queue:
        for target in graph.get(place, Counter()).keys() - distance.keys():
            distance[target] = distance[place] + 1
            queue.append(target)
    return [(place, hub, distance.get(place)) for place in graph]


def port_call_forecast(data_dir):
    calls = read_table_rows(data_dir, "atracacao")
    years = sorted({call["ano_pasta"] for call in calls})
    if len(years) < 2:
        return
    months = list(itertools.product(range(years[0], years[-1] + 2), range(1, 13)))
    design_matrix = np.array(
        [[index, *np.eye(12)[index % 12]] for index in range(len(months))]
    )
    call_ids = defaultdict(lambda: defaultdict(set))
    for call in calls:
        berthed_at = _parse_timestamp(call["data_atracacao"])
        is_complete = None not in (berthed_at, call["cdtup"], call["id_atracacao"])
        if is_complete and years[0] <= berthed_at.year <= years[-1]:
            call_ids[call["cdtup"]][berthed_at.year, berthed_at.month].add(
                call["id_atracacao"]
            )
    for port, by_month in call_ids.items():
        coefficients = np.linalg.lstsq(
            design_matrix[:-12], [len(by_month[m]) for m in months[:-12]]
        )[0]
        for month, forecast in zip(months[-12:], design_matrix[-12:] @ coefficients):
            yield port, date(*month, 1), float(forecast) if forecast >= 0.0001 else 0.0


def net_weight_imputation(data_dir):
    net_weights, features_by_id = Counter(), {}
    for row in read_table_rows(data_dir, "carga_conteinerizada"):
        net_weights[row["id_carga"]] += (
            _parse_positive_number(row["peso_conteinerizado"]) or 0
        )
    for row in read_table_rows(data_dir, "carga"):
        key, features = row["id_carga"], (
            _parse_positive_number(row["peso_bruto"]),
            _parse_positive_number(row["teu"]),
        )
        if row["acondicionamento"] == "Conteinerizada" and None not in (key, *features):
            features_by_id[key] = tuple(
                map(max, features, features_by_id.get(key, features))
            )
    training_ids = [
        key
        for key, (gross, _) in features_by_id.items()
        if 0 < net_weights[key] <= gross
    ]
    design_matrix = np.array(
        [(1, *features_by_id[key]) for key in training_ids], float
    ).reshape(-1, 3)
    coefficients, _, rank, _ = np.linalg.lstsq(
        design_matrix, np.array([net_weights[key] for key in training_ids], float)
    )
    for key, (gross, teu) in features_by_id.items():
        if not net_weights[key]:
            estimate = np.clip(
                coefficients @ np.array([1, gross, teu], float), 0, float(gross)
            )
            yield key, gross, teu, float(estimate) if rank == 3 else None
