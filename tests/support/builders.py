"""Builders for synthetic patent documents and archives used in tests."""

import io
import tarfile
from collections.abc import Iterable

ROOT = "questel-patent-document"


def _element(tag: str, content: str | None, **attributes: str | None) -> str:
    if content is None:
        return ""
    attributes_xml = "".join(
        f' {key}="{value}"' for key, value in attributes.items() if value is not None
    )
    return f"<{tag}{attributes_xml}>{content}</{tag}>"


def _group(parent_tag: str, child_tag: str, values: Iterable[str]) -> str:
    return _element(
        parent_tag, "".join(_element(child_tag, value) for value in values) or None
    )


def patent(
    number: str | None = "N0",
    titles: Iterable[tuple] = (("de", "Pumpe"), ("en", "Pump"), ("fr", "Pompe")),
    abstracts: Iterable[tuple] = (("en", ["A pump moves water."]),),
    granted: str | None = "20190828",
    filed: str | None = "20170101",
    claims: Iterable[str] = (),
    classes: Iterable[str] = (),
    cites: Iterable[tuple] = (),
    applicants: Iterable[str] = (),
    more_bibliography: str = "",
    more: str = "",
) -> str:
    """Build the XML for a patent document. Values are not escaped, so they may contain markup."""
    grant_xml = _element("publication-of-grant-date", _element("date", granted) or None)
    bibliography = [
        _element("publication-reference", _element("doc-number", number)),
        _element("application-reference", _element("date", filed)),
        _group("priority-claims", "priority-claim", claims),
        _element(
            "dates-of-public-availability",
            "<laid-open-date><date>20000101</date></laid-open-date>" + grant_xml,
        ),
        _group("classifications", "classification", classes),
        *(
            _element("invention-title", text, lang=lang, id=lang and f"title_{lang}")
            for lang, text in titles
        ),
        _element(
            "references-cited",
            "".join(
                _element("citation", text, category=category)
                for text, category in cites
            ),
        ),
        _group("applicants", "applicant", applicants),
        more_bibliography,
    ]
    abstract_elements = (
        _element("abstract", "".join(_element("p", p) for p in paragraphs), lang=lang)
        for lang, paragraphs in abstracts
    )
    return _element(
        ROOT,
        _element("bibliographic-data", "".join(bibliography))
        + "".join(abstract_elements)
        + more,
    )


def tar(
    members: Iterable[tuple],
    compression: str = "gz",
    tar_format: int = tarfile.GNU_FORMAT,
) -> bytes:
    """Build a tar archive from (name, content[, type]) tuples. The ``tarfile`` type defaults to a regular file."""
    buffer = io.BytesIO()
    with tarfile.open(
        fileobj=buffer, mode=f"w:{compression}", format=tar_format, encoding="utf-8"
    ) as archive:
        for name, content, *member_type in members:
            data = content.encode() if isinstance(content, str) else content
            member = tarfile.TarInfo(name)
            member.size, member.type = len(data), (
                member_type[0] if member_type else tarfile.REGTYPE
            )
            if member.issym():
                member.linkname = "a-target-that-needs-a-header-of-its-own/" * 4
            archive.addfile(member, io.BytesIO(data))
    return buffer.getvalue()


def qualified(
    filename: str,
    text: str | None,
    year: int | None = 2020,
    archive: str = "a",
    title: str | None = None,
):
    """Build a ``qualified_data`` row with a single-paragraph English abstract."""
    return filename, archive, title, [("en", [text])], year
