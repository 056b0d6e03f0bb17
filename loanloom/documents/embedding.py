"""Render a form as a PDF in caller-supplied fonts, embedding only the glyphs it uses."""

import zlib
from collections.abc import Sequence
from itertools import groupby

from loanloom.documents.page import (
    INK_COLOR,
    LINE_HEIGHT,
    TEXT_LEFT,
    TEXT_WIDTH,
    build_xref_and_trailer,
    build_page_objects,
    build_standard_font_entries,
)
from loanloom.documents.truetype import TrueTypeFont

_FIRST_FONT_OBJECT, _OBJECTS_PER_FONT = 5, 4


def _build_pdf_stream(content: bytes, entries: str = "") -> bytes:
    return (
        f"<<{entries}/Length {len(content)}>>\nstream\n".encode()
        + content
        + b"\nendstream"
    )


def _build_font_objects(
    font: TrueTypeFont, glyphs: Sequence[int], first_id: int
) -> list[bytes]:
    """Build a font subset's objects, numbered from `first_id`. Character codes index `glyphs`."""
    name = f"/FORMAA+Hand{first_id}"
    subset = font.subset(glyphs)
    widths, bounds = (
        " ".join(map(str, values)) for values in (map(font.width, glyphs), font.bounds)
    )
    dictionaries = [
        f"<</Type /Font /Subtype /Type0 /BaseFont {name} /Encoding /Identity-H "
        f"/DescendantFonts [{first_id + 1} 0 R]>>",
        f"<</Type /Font /Subtype /CIDFontType2 /BaseFont {name} /CIDToGIDMap /Identity "
        "/CIDSystemInfo <</Registry (Adobe) /Ordering (Identity) /Supplement 0>> "
        f"/W [0 [{widths}]] /FontDescriptor {first_id + 2} 0 R>>",
        f"<</Type /FontDescriptor /FontName {name} /Flags 4 /FontBBox [{bounds}] /ItalicAngle 0 "
        f"/Ascent {font.bounds[3]} /Descent {font.bounds[1]} /CapHeight {font.bounds[3]} /StemV 80 "
        f"/FontFile2 {first_id + 3} 0 R>>",
    ]
    font_stream = _build_pdf_stream(
        zlib.compress(subset), f"/Filter /FlateDecode /Length1 {len(subset)} "
    )
    return [*(text.encode() for text in dictionaries), font_stream]


class _GlyphWriter:
    """Renders each character in the first font that supports it and tracks the glyphs used."""

    def __init__(self, fonts: Sequence[TrueTypeFont]):
        self._fonts, self.complete = fonts, True
        self.used: dict[int, dict[int, int]] = {}

    def _font_for(self, character: str) -> int:
        return next(
            (i for i, font in enumerate(self._fonts) if character in font.glyphs), 0
        )

    def _line(self, line: str, size: float) -> str:
        commands, width = [], 1
        for font_index, characters in groupby(line, self._font_for):
            font, codes = self._fonts[font_index], self.used.setdefault(
                font_index, {0: 0}
            )
            glyphs = [font.glyphs.get(character, 0) for character in characters]
            self.complete &= all(glyphs)
            width += sum(map(font.width, glyphs))
            hex_codes = "".join(
                f"{codes.setdefault(glyph, len(codes)):04X}" for glyph in glyphs
            )
            commands.append(f"/Hand{font_index} 1 Tf <{hex_codes}> Tj")
        # Scale lines with unusually wide glyphs horizontally so they don't overflow the box.
        horizontal_scale = min(100, int(100 * TEXT_WIDTH * 1000 / max(width * size, 1)))
        return " ".join([f"T* {horizontal_scale} Tz", *commands])

    def write(self, tilt: str, text: str, lines: str, size: float, top: int) -> str:
        body = " ".join(self._line(line, size) for line in lines.split("\n"))
        return (
            f"q 1 {tilt} 0 1 {TEXT_LEFT} {top} cm "
            f"/Span << /ActualText <FEFF{text.encode('utf-16-be').hex().upper()}> >> BDC "
            f"BT {size:.3f} 0 0 {size:.3f} 0 0 Tm {body} ET EMC Q\n"
        )


def embedded_pdf(
    blank: str, entries: list[dict], tilt: str, fonts: Sequence[TrueTypeFont]
) -> tuple[bytes, bool]:
    """Return the PDF for `lay_out_entries` output and whether the fonts cover every character."""
    writer = _GlyphWriter(fonts)
    entry_commands = "".join(writer.write(tilt, **entry) for entry in entries)
    content = f"{blank}{INK_COLOR} rg {LINE_HEIGHT} TL\n{entry_commands}"
    first_ids = {
        font_index: _FIRST_FONT_OBJECT + _OBJECTS_PER_FONT * i
        for i, font_index in enumerate(writer.used)
    }
    font_refs = " ".join(
        f"/Hand{font_index} {first_id} 0 R"
        for font_index, first_id in first_ids.items()
    )
    objects = [
        text.encode()
        for text in build_page_objects(f"{build_standard_font_entries()} {font_refs}")
    ]
    objects.append(_build_pdf_stream(content.encode()))
    for font_index, first_id in first_ids.items():
        objects += _build_font_objects(
            fonts[font_index], list(writer.used[font_index]), first_id
        )

    pdf, offsets = b"%PDF-1.5\n", []
    for object_id, body in enumerate(objects, start=1):
        offsets.append(len(pdf))
        pdf += b"%d 0 obj\n%s\nendobj\n" % (object_id, body)
    return (
        pdf
        + f"{build_xref_and_trailer(offsets)}startxref\n{len(pdf)}\n%%EOF\n".encode(),
        writer.complete,
    )
