"""PDF page layout: the blank form template and the position and font size of each entry."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.documents.forms import FOOTER, SECTIONS, TITLE
from loanloom.functions.text import concat_for_display

PLAIN, BOLD = "Helvetica", "Helvetica-Bold"
INK_COLOR = "0.05 0.1 0.55"

# Dimensions in points on a US Letter page, with the origin at the lower left corner.
_PAGE_SIZE = (612, 792)
_LEFT = 66
_TOP = 728
_BOX_WIDTH = 480
_PADDING = 6
_LINE_BOX, _DESCRIPTION_BOX = 22, 190
_ENTRY_FONT_SIZE = 12
TEXT_LEFT = _LEFT + _PADDING
TEXT_WIDTH = _BOX_WIDTH - 2 * _PADDING

# Character width and line height as multiples of the font size, and the word-wrap overhead factor.
_CHARACTER_WIDTH = 0.6
LINE_HEIGHT = 1.25
_WRAP_LOSS = 1.3


def build_standard_font_entries(*font_names: str) -> str:
    """Build a page's font dictionary entries for standard fonts available in every PDF viewer."""
    return " ".join(
        f"/{font} <</Type /Font /Subtype /Type1 /BaseFont /{font} /Encoding /WinAnsiEncoding>>"
        for font in (PLAIN, BOLD, *font_names)
    )


def build_page_objects(font_entries: str) -> list[str]:
    """Build the first three objects of a one-page PDF. The content stream must be the fourth."""
    return [
        "<</Type /Catalog /Pages 2 0 R>>",
        "<</Type /Pages /Kids [3 0 R] /Count 1>>",
        f"<</Type /Page /Parent 2 0 R /MediaBox [0 0 {_PAGE_SIZE[0]} {_PAGE_SIZE[1]}] /Contents 4 0 R "
        f"/Resources <</Font <<{font_entries}>>>>>>",
    ]


def build_xref_and_trailer(offsets: list[int]) -> str:
    """Build the cross-reference table and trailer from the objects' byte offsets."""
    entries = "".join(f"{offset:010d} 00000 n \n" for offset in offsets)
    size = len(offsets) + 1
    return f"xref\n0 {size}\n0000000000 65535 f \n{entries}trailer\n<</Size {size} /Root 1 0 R>>\n"


def _label(font: str, size: int, x: int, y: int, text: str) -> str:
    return f"BT /{font} {size} Tf {x} {y} Td ({text}) Tj ET\n"


def render_blank_form() -> tuple[str, dict[str, int]]:
    """Return the blank form's drawing commands and the top edge of each field's box."""
    commands = ["48 40 516 716 re S\n", _label(BOLD, 20, _LEFT, _TOP, TITLE)]
    box_tops, y = {}, _TOP - 6
    for heading, fields in SECTIONS.items():
        y -= 26
        commands.append(_label(BOLD, 13, _LEFT, y, heading))
        for name, label in fields.items():
            height = _DESCRIPTION_BOX if name == "description" else _LINE_BOX
            commands.append(_label(PLAIN, 9, _LEFT, y - 17, f"{label}:"))
            box_tops[name] = y - 22
            y = box_tops[name] - height
            commands.append(f"{_LEFT} {y} {_BOX_WIDTH} {height} re S\n")
    commands.append(_label(PLAIN, 8, 232, 52, FOOTER))
    return "".join(commands), box_tops


def _build_entry_struct(
    text: Column, lines: Column, size: Column, top: Column
) -> Column:
    rounded_size = (F.floor(size * 1000) / 1000).alias("size")
    return F.struct(
        text.alias("text"), lines.alias("lines"), rounded_size, top.alias("top")
    )


def _lay_out_single_line(text: Column, top: Column) -> Column:
    max_size = TEXT_WIDTH / (_CHARACTER_WIDTH * (F.length(text) + 1))
    line = F.regexp_replace(text, r"[\t-\r]", " ")
    return _build_entry_struct(
        text, line, F.least(max_size, F.lit(_ENTRY_FONT_SIZE)), top
    )


def _lay_out_wrapped_text(text: Column, top: Column) -> Column:
    """Word-wrap the text, reducing the font size so that all of it fits its box."""
    height = _DESCRIPTION_BOX - _PADDING
    unscaled_area = _CHARACTER_WIDTH * LINE_HEIGHT * _WRAP_LOSS * (F.length(text) + 1)
    size = F.least(F.sqrt(TEXT_WIDTH * height / unscaled_area), F.lit(_ENTRY_FONT_SIZE))
    chars_per_line = F.floor(TEXT_WIDTH / (_CHARACTER_WIDTH * size))
    line_pattern = concat_for_display(
        "(?s)(.{1,", chars_per_line, r"}(?= |\z)|.{", chars_per_line, "}) ?"
    )
    lines = F.regexp_extract_all(text, line_pattern, 1)
    size = F.least(size, height / (LINE_HEIGHT * (F.size(lines) + 1)))
    return _build_entry_struct(text, F.array_join(lines, "\n"), size, top)


def lay_out_entries() -> Column:
    """Return one struct per field: `text`, newline-separated `lines`, font `size` and box `top`."""
    box_tops = render_blank_form()[1]
    description = _lay_out_wrapped_text(
        F.col("description"), F.lit(box_tops.pop("description"))
    )
    single_line_entries = F.zip_with(
        F.array(*box_tops), F.lit(list(box_tops.values())), _lay_out_single_line
    )
    return F.array_append(single_line_entries, description)
