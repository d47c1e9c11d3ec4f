"""Pure Python reference implementations of the XML and archive queries, each named after its query.

They share no code with the library: XML is parsed into a DOM, and tar blocks are decoded manually.
"""

import bz2
import copy
import functools
import hashlib
import itertools
import lzma
import re
import statistics
import zlib
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from xml.dom import expatbuilder
from xml.parsers import expat

import regex

from tests.support.builders import ROOT

_SPACE = " \t\r\n"


def words(text):
    return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())


def content_words(data, text, lang="en"):
    stop_words = _stop_words(data)
    return [word for word in words(text) if (lang, word) not in stop_words]


@functools.cache
def _stop_words(data):
    return set(data.stop_words)


def english_paragraphs(abstracts):
    return [
        p
        for a in abstracts or []
        if a and a["_lang"] == "en"
        for p in a["p"] or []
        if p is not None
    ]


def english_abstract(abstracts):
    paragraphs = english_paragraphs(abstracts)
    return " ".join(paragraphs) if paragraphs else None


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def _elements(node):
    return [child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE]


def _find(node, path):
    name, _, subpath = path.partition("/")
    children = [child for child in _elements(node) if child.tagName == name]
    return (
        [match for child in children for match in _find(child, subpath)]
        if subpath
        else children
    )


def _characters(node, deep=True):
    return "".join(
        (
            child.data
            if child.nodeType in (child.TEXT_NODE, child.CDATA_SECTION_NODE)
            else _characters(child) * deep
        )
        for child in node.childNodes
    )


def _text(node):
    return _characters(node).strip(_SPACE) or None


def _attribute(node, name):
    return node.getAttribute(name) if node.hasAttribute(name) else None


def _parse_date(text):
    try:
        return (
            date.fromisoformat(f"{text[:4]}-{text[4:6]}-{text[6:]}")
            if re.fullmatch("[0-9]{8}", text)
            else None
        )
    except (TypeError, ValueError):
        return None


class Document:
    """A bronze row and its derived fields. Malformed XML is treated as an empty document."""

    def __init__(self, file_path, filename, xml):
        self.file_path = file_path
        self.filename = filename
        self.xml = xml
        self.member = (file_path, filename)
        try:
            self.root = expatbuilder.parseString(
                xml or "", namespaces=False
            ).documentElement
            self.ok = True
        except expat.ExpatError:
            self.root = expatbuilder.parseString("<nothing/>").documentElement
            self.ok = False

        self.number = self._first("publication-reference/doc-number")
        self.raw_grant = self._first(
            "dates-of-public-availability/publication-of-grant-date/date"
        )
        self.granted = _parse_date(self.raw_grant)
        self.filed = _parse_date(self._first("application-reference/date"))
        self.year = self.granted and self.granted.year
        self.title_nodes = self.nodes("invention-title")
        self.langs = [_attribute(title, "lang") for title in self.title_nodes]
        self.titles = self.texts("invention-title")
        self.cited = self.texts("references-cited/citation")
        self.abstracts = [
            {
                "_lang": _attribute(abstract, "lang"),
                "p": [_text(p) for p in _find(abstract, "p")],
            }
            for abstract in _find(self.root, "abstract")
        ]
        self.abstract = english_abstract(self.abstracts)
        self.has_english = any(abstract["_lang"] == "en" for abstract in self.abstracts)
        self.title = self.title_in("en")
        self.qualified = self.has_english and "en" in self.langs

        titles = self.titles + [None, None]
        langs = self.langs + [None, None]
        title_and_marker = (
            (titles[1], langs[1])
            if any("en" in (lang or "") for lang in langs)
            else (titles[0],) * 2
        )
        self.positional_title, self.marker = title_and_marker
        self.positionally_qualified = self.has_english and "en" in (self.marker or "")

    def nodes(self, path):
        return _find(self.root, f"bibliographic-data/{path}")

    def texts(self, path):
        return [_text(node) for node in self.nodes(path)]

    def _first(self, path):
        return (self.texts(path) or [None])[0]

    def title_in(self, lang):
        return self.titles[self.langs.index(lang)] if lang in self.langs else None

    def title_attributes(self, position):
        return [
            _attribute(self.title_nodes[position], name)
            for name in ("lang", "format", "id")
        ]

    def paths(self):
        """Map each XML path to its occurrences, as (whether a sibling has the same tag, value) pairs."""

        def walk(node, path, is_repeated):
            yield path, (is_repeated, _characters(node, deep=False).strip(_SPACE))
            for name, value in node.attributes.items():
                yield f"{path}/@{name}", (False, value.strip(_SPACE))
            tag_counts = Counter(child.tagName for child in _elements(node))
            for child in _elements(node):
                yield from walk(
                    child, f"{path}/{child.tagName}", tag_counts[child.tagName] > 1
                )

        return group_by_key(walk(self.root, f"/{self.root.tagName}", False))


@functools.cache
def all_rows(data):
    return [Document(*row) for row in data.raw_data]


def well_formed(data):
    return [doc for doc in all_rows(data) if doc.ok]


def _oldest_first(data):
    return sorted(well_formed(data), key=lambda doc: (doc.file_path, doc.xml))


def current(data):
    return {doc.filename: doc for doc in _oldest_first(data)}.values()


def document_titles(data):
    for doc in well_formed(data):
        for position, title in enumerate(doc.titles):
            yield *doc.member, position, *doc.title_attributes(position), title


def english_titles(data):
    for doc in well_formed(data):
        for lang, title in zip(doc.langs, doc.titles):
            if "en" in (lang or ""):
                match_type = (
                    "equals"
                    if lang == "en"
                    else "endswith" if lang[-2:] == "en" else "contains"
                )
                yield *doc.member, lang, match_type, title


def english_title_or_fallback(data):
    return [
        (*doc.member, doc.title or "bad title", doc.title is None)
        for doc in all_rows(data)
    ]


def title_if_english_abstract(data):
    for doc in well_formed(data):
        yield *doc.member, doc.has_english, *(
            (doc.titles[0], doc.langs[0])
            if doc.has_english and doc.titles
            else (None, None)
        )


def fourth_title(data):
    for doc in well_formed(data):
        if len(doc.titles) > 3:
            yield *doc.member, len(doc.titles), doc.titles[3], *doc.title_attributes(3)


def formula_titles(data):
    for doc in well_formed(data):
        positions = itertools.count()
        for heading_no, heading in enumerate(_find(doc.root, "description/heading")):
            for title in filter(None, map(_text, _find(heading, "maths/math/title"))):
                yield *doc.member, heading_no, next(positions), title


def abstract_paragraphs(data):
    for doc in well_formed(data):
        for abstract_no, abstract in enumerate(doc.abstracts):
            for paragraph in list(enumerate(abstract["p"])) or [(None, None)]:
                yield *doc.member, abstract_no, abstract["_lang"], *paragraph


def grant_dates(data):
    for doc in well_formed(data):
        status = "valid" if doc.granted else "invalid" if doc.raw_grant else "missing"
        yield *doc.member, doc.raw_grant, status, doc.granted, doc.year


def title_glossary(data):
    for lang in ("de", "fr"):
        title_pairs = {
            (doc.title.lower(), doc.title_in(lang).lower())
            for doc in well_formed(data)
            if doc.title and doc.title_in(lang)
        }
        english_counts, foreign_counts, cooccurrences = Counter(), Counter(), Counter()
        for english, foreign in title_pairs:
            english = set(content_words(data, english))
            foreign = set(content_words(data, foreign, lang))
            english_counts.update(english)
            foreign_counts.update(foreign)
            cooccurrences.update(itertools.product(english, foreign))
        candidates_by_word = group_by_key(
            (
                word,
                (
                    -Fraction(
                        2 * n, english_counts[word] + foreign_counts[translation]
                    ),
                    translation,
                    n,
                ),
            )
            for (word, translation), n in cooccurrences.items()
            if n >= 3
        )
        for word, candidates in candidates_by_word.items():
            negative_dice, translation, n = min(candidates)
            yield lang, word, translation, n, float(-negative_dice)


def _first_matching_condition(**conditions):
    return next((name for name, is_met in conditions.items() if is_met), None)


def xml_parse_quarantine(data):
    for doc in all_rows(data):
        reason = _first_matching_condition(
            archive_error=(doc.filename, doc.xml) == ("Error", ""),
            null_xml=doc.xml is None,
            empty=not (doc.xml or "").strip(_SPACE),
            malformed=not doc.ok,
            foreign_root=doc.root.tagName != ROOT,
        )
        if reason:
            yield *doc.member, doc.xml, reason


def unqualified_documents(data):
    for doc in all_rows(data):
        reason = _first_matching_condition(
            not_parsed=not doc.ok,
            no_english_abstract=not doc.has_english,
            no_marker=doc.marker is None,
            marker_not_english="en" not in (doc.marker or ""),
        )
        if reason:
            yield *doc.member, doc.positional_title, doc.marker, reason


def title_rule_disagreement(data):
    for doc in well_formed(data):
        if (doc.positional_title, doc.positionally_qualified) != (
            doc.title,
            doc.qualified,
        ):
            yield *doc.member, doc.positional_title, doc.title, doc.positionally_qualified, doc.qualified


def document_validation(data):
    for doc in well_formed(data):
        violations = {
            "no_doc_number": doc.number is None,
            "no_title": not doc.titles,
            "empty_title": None in doc.titles,
            "title_without_lang": None in doc.langs,
            "repeated_title_lang": any(
                lang is not None and doc.langs.count(lang) > 1 for lang in doc.langs
            ),
            "no_abstract": not doc.abstracts,
            "empty_abstract": any(not any(abstract["p"]) for abstract in doc.abstracts),
            "bad_grant_date": doc.raw_grant and not doc.granted,
            "grant_before_filing": doc.granted
            and doc.filed
            and doc.granted < doc.filed,
        }
        yield from (
            (*doc.member, rule)
            for rule, is_violated in violations.items()
            if is_violated
        )


def language_coverage(data):
    def format_langs(langs):
        return ",".join("?" if lang is None else lang for lang in langs)

    docs = well_formed(data)
    groups = group_by_key(
        (
            (format_langs(doc.langs), format_langs(a["_lang"] for a in doc.abstracts)),
            doc.filename,
        )
        for doc in docs
    )
    return [
        (*key, len(filenames), len(set(filenames)), len(filenames) / len(docs))
        for key, filenames in groups.items()
    ]


def archive_qualification_funnel(data):
    for file_path, docs in group_by_key(
        (doc.file_path, doc) for doc in all_rows(data)
    ).items():
        stage_flags = [
            (
                (doc.filename, doc.xml) != ("Error", ""),
                doc.ok,
                doc.has_english,
                "en" in doc.langs,
                doc.granted,
            )
            for doc in docs
        ]
        counts = [
            sum(all(flags[:depth]) for flags in stage_flags) for depth in range(6)
        ]
        yield file_path, *counts, counts[4] / counts[0]


def qualified_by_region_year(data):
    def get_cube_keys(doc):
        region = doc.filename[:2]
        return (
            ("region_year", region, doc.year),
            ("region", region, None),
            ("year", None, doc.year),
            ("total", None, None),
        )

    groups = group_by_key(
        (key, doc.qualified) for doc in current(data) for key in get_cube_keys(doc)
    )
    return [
        (*key, len(flags), sum(flags), sum(flags) / len(flags))
        for key, flags in groups.items()
    ]


def miscoded_english_documents(data):
    def filter_english_codes(codes):
        return [
            code
            for code in codes
            if {"en", "eng"} & set(re.split("[-_]", (code or "").lower()))
        ]

    for doc in current(data):
        title_codes = filter_english_codes(doc.langs)
        abstract_codes = filter_english_codes(
            abstract["_lang"] for abstract in doc.abstracts
        )
        if title_codes and abstract_codes and not doc.qualified:
            yield doc.filename, doc.file_path, title_codes[0], abstract_codes[
                0
            ], doc.title_in(title_codes[0])


def silver_curate(data):
    return [
        (
            *doc.member,
            doc.positional_title,
            doc.marker,
            doc.raw_grant,
            doc.positionally_qualified,
        )
        for doc in all_rows(data)
    ]


def silver_qualified_data(data):
    return [
        (*doc.member, doc.title, doc.abstract, doc.year)
        for doc in all_rows(data)
        if doc.qualified
    ]


def _deliveries_with_stored_rows(data):
    stored_by_filename = group_by_key(
        (row.filename, row) for row in data.qualified_data
    )
    pairs = [(doc, stored_by_filename[doc.filename]) for doc in current(data)]
    return [
        (doc, rows)
        for doc, rows in pairs
        if all(row.file_path <= doc.file_path for row in rows)
    ]


def silver_upsert(data):
    updates = {doc.filename: doc for doc, _ in _deliveries_with_stored_rows(data)}
    for row in data.qualified_data:
        if row.filename not in updates:
            yield row._replace(abstract=english_abstract(row.abstract))
    yield from (
        (doc.filename, doc.file_path, doc.title, doc.abstract, doc.year)
        for doc in updates.values()
        if doc.qualified
    )


def search_index_sync(data):
    for doc, stored_rows in _deliveries_with_stored_rows(data):
        fields = (doc.title, doc.abstract, doc.year)
        if not doc.qualified:
            if stored_rows:
                yield doc.filename, "delete", None, None, None
        elif {
            (row.title, english_abstract(row.abstract), row.publication_year)
            for row in stored_rows
        } != {fields}:
            yield doc.filename, "update" if stored_rows else "create", *fields


def document_version_history(data):
    for filename, docs in group_by_key(
        (doc.filename, doc) for doc in _oldest_first(data)
    ).items():
        runs = itertools.groupby(
            docs, lambda doc: (doc.title, doc.abstract, doc.raw_grant)
        )
        versions = [(next(run).file_path, state) for state, run in runs] + [
            (None, None)
        ]
        for version_no, ((valid_from, state), (valid_to, _)) in enumerate(
            itertools.pairwise(versions), start=1
        ):
            yield filename, version_no, valid_from, valid_to, *state


def corrections_by_week(data):
    flags_by_week = defaultdict(list)
    for versions in group_by_key(
        (row[0], row) for row in document_version_history(data)
    ).values():
        for previous_row, row in zip([versions[0], *versions], versions):
            changed = [old != new for old, new in zip(previous_row[4:], row[4:])]
            flags_by_week[week_of(row[2]) or "unknown"].append(
                (row[1] == 1, row[1] > 1, *changed)
            )
    return [(week, *map(sum, zip(*flags))) for week, flags in flags_by_week.items()]


def silver_bibliography_tables(data):
    paths = {
        "classification": "classifications/classification",
        "applicant": "applicants/applicant",
        "citation": "references-cited/citation",
        "priority": "priority-claims/priority-claim",
    }
    for doc, (kind, path) in itertools.product(current(data), paths.items()):
        for position, node in enumerate(doc.nodes(path)):
            yield doc.filename, kind, position, _text(node), (
                _attribute(node, "category") if kind == "citation" else None
            )


def current_rows(data):
    return [
        (doc.filename, doc.file_path, doc.title, doc.year, doc.qualified)
        for doc in current(data)
    ]


def current_word_counts(data):
    return Counter(
        word
        for doc in current(data)
        if doc.qualified
        for word in content_words(data, doc.abstract)
    ).items()


def grants_by_class_year(data):
    groups = defaultdict(list)
    for doc in current(data):
        subclasses = {
            text[:4]
            for text in doc.texts("classifications/classification")
            if text and doc.granted
        }
        for subclass in subclasses:
            groups[subclass, doc.year].append((doc, 1 / len(subclasses)))
    for key, grants in groups.items():
        days_to_grant = [
            (doc.granted - doc.filed).days
            for doc, _ in grants
            if doc.filed and doc.filed <= doc.granted
        ]
        yield *key, len(grants), sum(weight for _, weight in grants), (
            float(statistics.median(days_to_grant)) if days_to_grant else None
        )


def top_applicants_by_year(data):
    counts_by_year = defaultdict(Counter)
    for doc in current(data):
        if doc.granted:
            counts_by_year[doc.year].update(
                {
                    re.sub("[ \t\r\n]+", " ", a.lower())
                    for a in doc.texts("applicants/applicant")
                    if a
                }
            )
    for year, grant_counts in counts_by_year.items():
        top_applicants = sorted(
            grant_counts, key=lambda name: (-grant_counts[name], name)
        )[:10]
        yield from (
            (year, rank, name, grant_counts[name])
            for rank, name in enumerate(top_applicants, start=1)
        )


def _citation_pairs(data, category=None):
    return {
        (doc.number, cited)
        for doc in well_formed(data)
        for node, cited in zip(doc.nodes("references-cited/citation"), doc.cited)
        if doc.number
        and cited
        and cited != doc.number
        and category in (None, _attribute(node, "category"))
    }


def citation_counts(data):
    doc_numbers = {doc.number for doc in well_formed(data) if doc.number}
    out_degree = Counter(source for source, _ in _citation_pairs(data))
    in_degree, x_in_degree = (
        Counter(target for _, target in _citation_pairs(data, category))
        for category in (None, "X")
    )
    return [
        (n, n in doc_numbers, in_degree[n], x_in_degree[n], out_degree[n])
        for n in doc_numbers | set(in_degree)
    ]


def citation_flows_by_class(data):
    subclasses, filing_dates = {}, {}
    for number, versions in group_by_key(
        (doc.number, doc) for doc in well_formed(data)
    ).items():
        primary_subclasses = [
            next(filter(None, doc.texts("classifications/classification")), "")[:4]
            for doc in versions
        ]
        subclasses[number] = min(filter(None, primary_subclasses), default=None)
        filing_dates[number] = min(
            (doc.filed for doc in versions if doc.filed), default=None
        )
    flows = group_by_key(
        ((subclasses[a], subclasses[b]), (a, b))
        for a, b in _citation_pairs(data)
        if subclasses[a] and subclasses.get(b)
    )
    for flow, edges in flows.items():
        lags = [
            (filing_dates[a] - filing_dates[b]).days
            for a, b in edges
            if filing_dates[a] and filing_dates[b]
        ]
        yield *flow, len(edges), statistics.fmean(lags) if lags else None


def page_rank(nodes, edges, iterations=20):
    out_degree = Counter(source for source, _ in edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_degree
        )
        next_scores = {
            node: (0.15 + 0.85 * dangling_mass) / len(nodes) for node in nodes
        }
        for source, target in edges:
            next_scores[target] += 0.85 * scores[source] / out_degree[source]
        scores = next_scores
    return scores


def citation_rank(data):
    doc_numbers = {doc.number for doc in well_formed(data) if doc.number}
    edges = [edge for edge in _citation_pairs(data) if edge[1] in doc_numbers]
    in_degree = Counter(target for _, target in edges)
    return [
        (node, score, in_degree[node])
        for node, score in page_rank(doc_numbers, edges).items()
    ]


def listed_files(data):
    files_by_list = group_by_key(
        (line.list_name, line.path.split("/")[1])
        for line in data.path_lists
        if "/" in line.path
    )
    return {list_name: set(files) for list_name, files in files_by_list.items()}


def topic_citation_reach(data):
    versions = group_by_key((doc.filename, doc) for doc in well_formed(data))
    filenames_by_number = group_by_key(
        (doc.number, doc.filename) for doc in well_formed(data) if doc.number
    )
    for list_name, files in listed_files(data).items():
        frontier, visited, hops = files & set(versions), set(), 0
        while frontier and list_name.endswith(".positive.txt"):
            yield from ((list_name, filename, hops) for filename in frontier)
            visited |= frontier
            frontier = {
                f
                for citing in frontier
                for doc in versions[citing]
                for number in doc.cited
                for f in filenames_by_number[number]
            }
            frontier, hops = frontier - visited, hops + 1


def components(edges):
    neighbours = group_by_key(pair for a, b in edges for pair in ((a, b), (b, a)))
    unvisited = set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            new_nodes = unvisited.intersection(neighbours[node])
            unvisited -= new_nodes
            component.extend(new_nodes)
        yield component


def patent_families(data):
    edges = [(doc.filename, doc.filename) for doc in well_formed(data)]
    edges += [
        (doc.filename, (claim,))
        for doc in well_formed(data)
        for claim in doc.texts("priority-claims/priority-claim")
        if claim
    ]
    for component in components(edges):
        family = sorted(node for node in component if isinstance(node, str))
        yield from ((filename, family[0], len(family)) for filename in family)


def family_english_titles(data):
    titles = {doc.filename: doc.title for doc in current(data)}
    for family, members in group_by_key(
        (row[1:], row[0]) for row in patent_families(data)
    ).items():
        title_source = min(filter(titles.get, members), default=None)
        yield from (
            (member, *family, title_source, titles[title_source])
            for member in members
            if title_source and not titles[member]
        )


def xml_schema_inference(data):
    for path, occurrences_per_doc in group_by_key(
        entry for doc in well_formed(data) for entry in doc.paths().items()
    ).items():
        occurrences = list(itertools.chain.from_iterable(occurrences_per_doc))
        values = [value for _, value in occurrences if value]
        value_type = _first_matching_condition(
            none=not values,
            long=all(re.fullmatch("-?[0-9]{1,18}", value) for value in values),
            double=all(re.fullmatch("-?[0-9]+([.][0-9]+)?", value) for value in values),
            string=True,
        )
        yield path, len(occurrences_per_doc), any(
            is_repeated for is_repeated, _ in occurrences
        ), value_type


def week_of(path):
    return (re.findall("_([0-9]{6})_", path) or [None])[0]


def xml_schema_drift(data):
    dated_docs = [
        (week_of(doc.file_path), doc)
        for doc in well_formed(data)
        if week_of(doc.file_path)
    ]
    for path, weeks in group_by_key(
        (path, week) for week, doc in dated_docs for path in doc.paths()
    ).items():
        first_week, last_week = min(weeks), max(weeks)
        n_before = sum(week < first_week for week, _ in dated_docs)
        n_after = sum(week > last_week for week, _ in dated_docs)
        drift = _first_matching_condition(
            transient=n_before and n_after, added=n_before, dropped=n_after, stable=True
        )
        yield path, first_week, last_week, len(set(weeks)), len(
            weeks
        ), n_before, n_after, drift


def _complete_documents(content):
    """Extract the outermost patent elements that close before the first parse error."""
    parser = expat.ParserCreate("utf-8")
    start_offsets = []
    docs = []

    def handle_end_element(name):
        if name == ROOT:
            start = start_offsets.pop()
            if not start_offsets:
                is_empty = content.startswith(f"<{ROOT}/>".encode(), start)
                unclosed_xml = content[start : parser.CurrentByteIndex].decode()
                docs.append(f"<{ROOT}/>" if is_empty else f"{unclosed_xml}</{ROOT}>")

    parser.StartElementHandler = lambda name, _: (
        start_offsets.append(parser.CurrentByteIndex) if name == ROOT else None
    )
    parser.EndElementHandler = handle_end_element
    try:
        parser.Parse(content, True)
    except expat.ExpatError:
        pass
    return docs


def loose_documents(data):
    for path, content in data.xml_files:
        for doc in (
            Document(path, None, xml) for xml in _complete_documents(content.encode())
        ):
            yield path, doc.number, doc.title, len(doc.titles), len(
                doc.abstracts
            ), doc.granted


def _decompress(content):
    """Return the compression codec, all recoverable bytes, and whether the stream is complete."""
    codecs_by_magic = {
        b"\x1f\x8b": ("gzip", zlib.decompressobj(31)),
        b"BZh": ("bzip2", bz2.BZ2Decompressor()),
        b"\xfd7zXZ\x00": ("xz", lzma.LZMADecompressor()),
    }
    for magic, (codec, decompressor) in codecs_by_magic.items():
        if content.startswith(magic):
            return codec, decompressor.decompress(content), decompressor.eof
    return "none", content, True


def read_archive(content):
    """Return the compression codec, the complete (name, type, bytes) entries, and whether the archive is corrupt."""
    compression, blocks, is_complete = _decompress(content)
    member_types = {"0": "file", "1": "hardlink", "2": "symlink", "5": "directory"}
    entries, offset, long_name = [], 0, None
    while (
        len(header := blocks[offset : offset + 512]) == 512
        and header[257:262] == b"ustar"
    ):
        size = int(header[124:135], 8)
        type_flag = chr(header[156])
        body = blocks[offset + 512 : offset + 512 + size]
        offset += 512 + -(-size // 512) * 512
        if type_flag in "Lx":
            long_name = (
                body.rstrip(b"\0")
                if type_flag == "L"
                else (re.findall(rb" path=(.*)\n", body) or [None])[0]
            )
        elif type_flag not in "Kg" and len(body) == size:
            name = long_name or header[:100].rstrip(b"\0")
            long_name = None
            entries.append(
                (name.decode().rstrip("/"), member_types.get(type_flag, "other"), body)
            )
    return (
        compression,
        entries,
        bool(content) and not (is_complete and header == bytes(512)),
    )


def _try_decode(body):
    try:
        return body.decode()
    except UnicodeDecodeError:
        return None


def archive_member_inventory(data):
    for archive in data.archives:
        for position, (name, kind, body) in enumerate(
            read_archive(archive.content)[1], start=1
        ):
            size_and_checksum = (
                (len(body), hashlib.sha256(body).hexdigest())
                if kind == "file"
                else (None, None)
            )
            yield archive.path, position, name, kind, *size_and_checksum


def archive_health_report(data):
    for archive in data.archives:
        compression, entries, is_corrupt = read_archive(archive.content)
        files = [(name, body) for name, kind, body in entries if kind == "file"]
        n_undecodable = sum(_try_decode(body) is None for _, body in files)
        n_bytes = sum(len(body) for _, body in files)
        status = _first_matching_condition(
            zero_bytes=not archive.content,
            damaged=is_corrupt,
            no_files=not files,
            bad_encoding=n_undecodable,
            ok=True,
        )
        yield archive.path, compression, status, len(
            files
        ), n_bytes, n_undecodable, len(files) - len(dict(files))


def to_mount_path(path):
    return re.sub("^dbfs:", "/dbfs", path)


def unpacked_rows(data):
    for archive in data.archives:
        _, entries, is_corrupt = read_archive(archive.content)
        for name, text in (
            (name, _try_decode(body)) for name, kind, body in entries if kind == "file"
        ):
            yield to_mount_path(archive.path), name, text or "", (
                "encoding" if text is None else None
            )
        if is_corrupt:
            yield to_mount_path(archive.path), "Error", "", "archive"


def good_members(data):
    return [row[:3] for row in unpacked_rows(data) if row[3] is None]


def probed_members(data):
    for doc in itertools.starmap(Document, good_members(data)):
        yield *doc.member, doc.ok, len(doc.titles), len(
            doc.abstracts
        ), doc.raw_grant, doc.has_english and "fr" in doc.langs


def published_members(data):
    return [
        (doc.abstract, doc.title, doc.year)
        for doc in itertools.starmap(Document, good_members(data))
        if doc.qualified
    ]


def missing_members(data):
    loaded_keys = {row[:2] for row in data.raw_data}
    return {
        row[:2]: row for row in good_members(data) if row[:2] not in loaded_keys
    }.values()


def load_report(data):
    existing_counts, added_counts = (
        Counter(row[0] for row in rows)
        for rows in (data.raw_data, missing_members(data))
    )
    paths = {to_mount_path(archive.path) for archive in data.archives}
    return [
        (
            path,
            existing_counts[path],
            added_counts[path],
            existing_counts[path] + added_counts[path],
        )
        for path in paths
    ]


def lake_incremental_update(data):
    """Yield the index rows after upserting each document in the archives at its latest version across all of bronze."""
    loaded_keys = {row[:2] for row in data.raw_data}
    archive_paths = {to_mount_path(archive.path) for archive in data.archives}
    bronze_rows = [
        *data.raw_data,
        *(row for row in good_members(data) if row[:2] not in loaded_keys),
    ]
    affected_filenames = {
        row[1] for row in bronze_rows if row[0] in archive_paths and Document(*row).ok
    }
    upsert_data = copy.copy(data)
    upsert_data.raw_data = [row for row in bronze_rows if row[1] in affected_filenames]
    for filename, rows in group_by_key(
        (row[0], row[1:]) for row in silver_upsert(upsert_data)
    ).items():
        _, title, abstract, year = max(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )
        yield filename, abstract, title, year


def silver_nested_view(data):
    for doc in all_rows(data):
        paths = ("publication-reference/kind", "legal-status", "sheet-count")
        kind, status, sheet_count = ((doc.texts(path) or [None])[0] for path in paths)
        sheet_count = (
            int(sheet_count) if re.fullmatch("[0-9]{1,18}", sheet_count or "") else None
        )
        n_values = sum(
            bool(value)
            for occurrences in doc.paths().values()
            for _, value in occurrences
        )
        yield *doc.member, doc.ok, _attribute(
            doc.root, "lang"
        ), kind, status, sheet_count, (n_values if doc.ok else None)


def silver_description_sections(data):
    for doc in current(data):
        sections = []
        for description in _find(doc.root, "description"):
            for position, element in enumerate(
                element
                for element in _elements(description)
                if element.tagName in ("heading", "p")
            ):
                without_maths = element.cloneNode(deep=True)
                for maths in without_maths.getElementsByTagName("maths"):
                    maths.parentNode.removeChild(maths)
                if element.tagName == "heading" or not position:
                    heading = None if element.tagName == "p" else _text(without_maths)
                    sections.append((_attribute(description, "lang"), heading, []))
                if element.tagName == "p" and _text(element):
                    sections[-1][2].append(_text(element))
        for section_no, (lang, heading, paragraphs) in enumerate(sections):
            yield doc.filename, section_no, lang, heading, len(paragraphs), "\n".join(
                paragraphs
            ) or None
