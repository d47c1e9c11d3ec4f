"""Small edge-case datasets. All data, including the corrupt records and archives, is synthetic."""

import random
import tarfile
from datetime import datetime, timedelta

from tests.support.builders import ROOT, patent, qualified, tar

_LANDING_DIR = "/mnt/landing"
_BASE_ARRIVAL_TIME = datetime(2024, 12, 28, 23, 59, 59, 999000)
_WORDS = (
    "heat pump water valve seal rotor the of and Café m² x1 resin nozzle Öl Z".split()
)


def _archive_name(week: int, first: int, last: int, kind: str = "back") -> str:
    return f"feed_{week}_{kind}_{first}_{last}.tgz"


def _archive_path(week: int, first: int = 1, last: int = 3) -> str:
    return f"/dbfs{_LANDING_DIR}/{_archive_name(week, first, last)}"


def _random_sentence(rng: random.Random, n_words: int) -> str:
    return "".join(
        word + rng.choice(" -_' ") for word in rng.choices(_WORDS, k=n_words)
    )


def _standalone_documents() -> list[str | None]:
    valid_xml = patent()
    descriptions_xml = (
        "<description><heading>Plain</heading><heading>Own <maths><math><title>One</title><title/></math>"
        "<math><title> Two </title></math></maths> text<title>Stray</title></heading></description>"
        '<description lang="de"><p>Lead <maths>x</maths></p><p/><other/><p>Lead x</p><heading/><p> </p>'
        "<heading>A<b><maths>y</maths>B</b></heading><p>Body</p></description>"
        "<description><heading><maths/><maths><math><title>Th<i>re</i>e</title></math></maths></heading></description>"
    )
    title_lists = [
        [],
        [("en", "Lone")],
        [("de", "Verfahren")],
        [("de", "Rohr")],
        [("en", "First"), ("de", "Zwei")],
        [("de", "Eins"), ("en", " \n"), ("en", "Later")],
        [
            ("de", "Eins"),
            ("en-GB", "British"),
            ("EN", "Loud"),
            ("mt-en", "Machine"),
            ("eng", "Long"),
        ],
        [("en", "Named"), (None, "Bare"), ("", "Blank code"), (None, "")],
        [
            ("de", "W&#228;rme"),
            ("en", "H<sub>2</sub>O &amp; <![CDATA[<b> & ]]>pump<!-- no -->  "),
        ],
    ]
    abstract_lists = [
        [],
        [("en", [])],
        [("EN", ["Loud"]), (None, ["Bare"])],
        [
            ("en", ["", " One\r\n two "]),
            ("de", ["Drei"]),
            ("en", ["C<sub>2</sub> <b>x</b> <i>y</i>"]),
        ],
        [("en", ['Quote " and \\ and   and \U0001d6fc', "word " * 5000])],
    ]
    dates = [
        None,
        "",
        " 20200229\n",
        "20190229",
        "00000000",
        "00000101",
        "2015-07-29",
        "201507",
        "15821010",
    ]
    return [
        *(patent(titles=titles) for titles in title_lists),
        *(patent(abstracts=abstracts) for abstracts in abstract_lists),
        *(
            patent(granted=date)
            for date in [*dates, "٢٠٢٠0101", "+0200101", "202001011"]
        ),
        patent(
            number=None, filed="20200101", classes=["C01B 1/00"], cites=[("N1", "X")]
        ),
        patent(more=descriptions_xml),
        patent(
            more_bibliography="<!-- <invention-title lang='en'>Gone</invention-title> -->"
        ),
        patent(
            more_bibliography="<invention-title format='ocr' lang = 'es'>Cuarto</invention-title>"
        ),
        patent(
            more='<m:x xml:lang="en" size="1.5">-7</m:x><Abstract/><big>1234567890123456789</big><a.b/>'
        ),
        valid_xml.replace(f"<{ROOT}>", f'<{ROOT} xmlns="urn:example">'),
        '<?xml version="1.0" encoding="ISO-8859-1"?>\r\n'
        + patent(titles=[("en", "Café")])
        + "<!-- end -->\n",
        f'<!DOCTYPE {ROOT} [<!ENTITY firm "Acme">]>'
        + patent(titles=[("en", "&firm; pump")]),
        valid_xml.replace(ROOT, "other-root"),
        *(
            None,
            "",
            " \t\r\n",
            "plain text",
            valid_xml[:-9],
            valid_xml + "<more/>",
            valid_xml + "&",
        ),
        *(
            patent(more=malformed_xml)
            for malformed_xml in (
                "<note>a & b</note>",
                "<note>",
                "<note>&nbsp;</note>",
                "<note a=1/>",
            )
        ),
        ' <?xml version="1.0"?>' + valid_xml,
    ]


def _linked_document(rng: random.Random, doc_index: int) -> str:
    return patent(
        number=f"N{doc_index % 35}",
        titles=[
            (lang, _random_sentence(rng, 3))
            for lang in rng.sample(["de", "en", "en", "fr"], 3)
        ],
        abstracts=[(rng.choice(["en", "en", "de"]), [_random_sentence(rng, 6)])],
        granted=rng.choice(["20190301", "20191130", "20200615", None]),
        filed=rng.choice(["20170101", "20180707", "20190301", "20210101", "x"]),
        claims=(
            [f"P{doc_index}", f"P{doc_index + 1}"] if doc_index % 13 else ["", "D1.xml"]
        ),
        classes=rng.choices(
            ["C01B 1/00", "C01B 2/00", "c01b", "A6", "", "H04L 9/32"],
            k=rng.randrange(4),
        ),
        cites=[
            (rng.choice(["", f"N{rng.randrange(45)}"]), rng.choice(["X", "x", None]))
            for _ in "abc"
        ],
        applicants=rng.choices(["Acme  Ltd", "ACME\tLTD", "", *"BCDEFGHIJKLMÖ"], k=3),
    )


def _raw_data(rng: random.Random) -> list[tuple]:
    rows = [
        (_archive_path(202301), f"EP2019{n:02d}.xml", xml)
        for n, xml in enumerate(_standalone_documents())
    ]
    for doc_index in range(40):
        for week in rng.choices([202302, 202310, 202405], k=rng.randint(1, 3)):
            rows.append(
                (
                    _archive_path(week),
                    f"D{doc_index}.xml",
                    _linked_document(rng, doc_index),
                )
            )
    # Hot key: one filename recurs in every delivery, with long runs of the same state and several XML payloads per archive.
    for n in range(120):
        xml = patent(
            titles=[("en", f"State {n // 7 % 3}")],
            granted=None,
            more=f"<run>{rng.random()}</run>",
        )
        rows.append((_archive_path(202320, n // 2, n // 2), "index.xml", xml))
    rows += [
        (_archive_path(202452), "D1.xml", "<cut"),
        (_archive_path(202452), "Error", ""),
        (_archive_path(202451), "Error", ""),
        (_archive_path(202450), "Error", None),
        (_archive_path(202449, 1, 1), "Error", patent(more="<late/>")),
        (_archive_path(202501), "a.xml", patent()),
        ("/elsewhere/x_1234567_.tgz", "", patent()),
    ]
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return [
        *rows,
        (
            _archive_path(202302),
            "relative.xml",
            patent(titles=[("de", "Rohr")], claims=["P3"]),
        ),
    ]


def _archive_contents(rng: random.Random) -> list[bytes]:
    members = [
        (f"{letter}.xml", _linked_document(rng, n)) for n, letter in enumerate("abcdef")
    ]
    edge_case_members = [
        ("folder/", "", tarfile.DIRTYPE),
        ("folder/" + "long" * 60 + "ü.xml", patent()),
        ("soft", "", tarfile.SYMTYPE),
        ("hard", "", tarfile.LNKTYPE),
        ("pipe", "", tarfile.FIFOTYPE),
        ("twice.xml", patent("N1")),
        ("twice.xml", patent("N2")),
        ("twice.xml", "Größe".encode("latin-1")),
        ("surrogate.xml", b"\xed\xa0\x80"),
        ("Error", ""),
        ("notes.txt", "﻿plain\x00text"),
    ]
    gzipped_tar = tar(members)
    uncompressed_tar = tar([("a.xml", "x" * 512), ("b.xml", "y" * 600)], "")
    return [
        gzipped_tar,
        *(tar(members, compression) for compression in ("", "bz2", "xz")),
        tar(edge_case_members),
        tar(edge_case_members, tar_format=tarfile.PAX_FORMAT),
        tar([]),
        tar(edge_case_members[:1]),
        b"",
        b"this is no archive",
        gzipped_tar[: len(gzipped_tar) * 3 // 4],
        gzipped_tar[:-3],
        gzipped_tar[:5],
        tar(members, "xz")[:-200],
        *(uncompressed_tar[:size] for size in (1024, 1100, 1800)),
    ]


def _mount_listing(rng: random.Random) -> list[tuple]:
    ranges = [
        (1, 3),
        (4, 6),
        (5, 9),
        (6, 12),
        (12, 12),
        (20, 30),
        (31, 40),
        (50, 45),
        (60, 10**18 - 1),
    ]
    names = [_archive_name(202301, *bounds) for bounds in ranges] + [
        "again_" + _archive_name(202301, 20, 30)
    ]
    names += [
        _archive_name(202452, first, first + rng.randrange(6), "upd")
        for first in rng.sample(range(150), 45)
    ]
    names += [
        _archive_name(week, 1, 3) for week in (202302, 202450, 202451, 202452, 202501)
    ] + [_archive_name(202449, 1, 1)]
    names += [
        "whole.tgz",
        "loud.TGZ",
        "folder.tgz/",
        _archive_name(202301, 13, 19) + ".md5",
        _archive_name(202301, 13, 19) + "\n",
    ]
    return [
        (
            f"dbfs:{_LANDING_DIR}/{name}",
            name,
            rng.choice([0, 7, 90, 3 << 30]),
            _BASE_ARRIVAL_TIME + timedelta(n % 5),
        )
        for n, name in enumerate(names)
    ]


def _xml_files() -> list[tuple]:
    first_xml = patent("N1")
    second_xml = patent("N2", [("en", "H<sub>2</sub>O é")], [], "20150231")
    contents = [
        first_xml,
        f"<delivery>{first_xml}<batch>{second_xml}{second_xml}</batch><!-- {first_xml} --></delivery>",
        f"<delivery>{patent('N3', more=first_xml)}</delivery>",
        f"<delivery>{first_xml}{second_xml[:-30]}",
        f"<delivery>{first_xml} & {second_xml}</delivery>",
        f'<?xml version="1.0" encoding="ISO-8859-1"?><delivery>{second_xml}<{ROOT}/>',
        first_xml + second_xml,
        "<delivery/>",
        "plain text",
        "",
    ]
    return [
        (f"dbfs:/mnt/_loose [{n}]/{'deep/' * 10 * n}set.xml", content)
        for n, content in enumerate(contents)
    ]


def _qualified_data(rng: random.Random) -> list[tuple]:
    rows = [
        (
            f"D{rng.randrange(60)}.xml",
            _archive_path(rng.choice([202201, 202310, 202440])),
            rng.choice([None, _random_sentence(rng, 2)]),
            [
                (lang, [_random_sentence(rng, 8), None])
                for lang in rng.sample(["en", "en", "de", None, "und"], 3)
            ],
            rng.choice([2016, 2018, 2019, 2020, None]),
        )
        for _ in range(90)
    ]
    rows += [
        qualified("crowded.xml", _random_sentence(rng, 4), 2018 + n % 3, title="Same")
        for n in range(110)
    ]
    rows += [
        ("none.xml", "a", None, None, 2017),
        (
            "hollow.xml",
            "a",
            "",
            [None, ("en", None), ("en", []), ("EN", ["Loud"])],
            None,
        ),
        ("blank.xml", "a", "the", [("en", [""])], 2020),
        qualified("stop.xml", "the of and"),
        qualified(
            "marks.xml",
            'café "q" \\ a\nb\r \x00 \U0001d6fc\n{"index":{}}',
            title="﻿ T\n",
        ),
        qualified(
            "EP201920.xml", "A pump moves water.", None, _archive_path(202201), "Pump"
        ),
        qualified(
            "EP201921.xml", "A pump moves water.", None, _archive_path(202201), "Pump"
        ),
        qualified(
            "EP201921.xml", "A pump moves water.", None, _archive_path(202301), None
        ),
    ]
    return rows + rng.sample(rows, 15)


def _path_lists(rng: random.Random) -> list[tuple]:
    names = [
        "heat.positive.txt",
        "heat.negative.txt",
        "odd %/=name.positive.txt",
        "lone.negative.txt",
        "notes",
        "",
    ]
    rows = [
        (name, f"vol1/D{rng.randrange(70)}.xml") for name in names for _ in range(25)
    ]
    lines = [
        "",
        " ",
        "# note",
        "EP201901.xml",
        "a/",
        "/EP201901.xml",
        "/a/EP201901.xml",
        "a/EP201901.xml/x",
    ]
    lines += [
        " a/ep201912 ",
        "a/E",
        "a/EP2019",
        "a/EP201913",
        "a/EP201900",
        "a/EP000001",
        "a/EP20x901",
        "a/ÖÜ000101",
    ]
    return (
        rows
        + [(name, line) for name in names[:2] for line in lines * 2]
        + [(names[0], "v/crowded.xml")]
    )


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the edge-case rows for each table, keyed by table name."""
    rng = random.Random(7)
    contents = _archive_contents(rng)
    paths = [
        f"dbfs:{_LANDING_DIR}/{_archive_name(202501 + n, 1, 3)}"
        for n in range(len(contents) - 2)
    ]
    paths += ["s3:/odd dbfs:/_a*[1]%20.tgz", "relative.tar"]
    searches = [
        *(
            (text, None, None)
            for text in (
                None,
                "",
                "the of",
                "unknown",
                "PUMP, pump!",
                "heat the water",
                "CAFÉ m²",
            )
        ),
        *(
            ("valve seal", start_year, end_year)
            for start_year, end_year in (
                (2019, None),
                (None, 2018),
                (2018, 2019),
                (2020, 2018),
            )
        ),
        ("same rotor nozzle", None, None),
    ]
    return {
        "archives": [
            (path, _BASE_ARRIVAL_TIME, len(content), content)
            for path, content in zip(paths, contents)
        ],
        "mount_listing": _mount_listing(rng),
        "raw_data": _raw_data(rng),
        "xml_files": _xml_files(),
        "qualified_data": _qualified_data(rng),
        "path_lists": _path_lists(rng),
        "stop_words": [
            ("en", "the"),
            ("en", "the"),
            ("en", "of"),
            ("en", "and"),
            ("de", "öl"),
            ("und", "z"),
        ],
        "saved_searches": [
            (search_id, *search) for search_id, search in enumerate(searches)
        ],
    }
