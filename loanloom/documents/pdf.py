"""Render application forms as one-page PDFs with simulated handwriting.

Entries are blue and slightly tilted. With the standard italic fonts, which every viewer has, a PDF
is a fixed template around the entries and is built using only Spark's string functions. A Python
UDF renders only the forms that need an embedded font, for custom handwriting or non-Latin-1 text.
"""

from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.documents import embedding, page, truetype
from loanloom.documents.forms import file_name
from loanloom.functions.draws import DEFAULT_SEED, RowRandom
from loanloom.functions.text import concat_for_display
from loanloom.operators.reshape import with_columns_computed_once

STANDARD_HANDWRITING_FONTS = (
    "Times-Italic",
    "Times-BoldItalic",
    "Helvetica-Oblique",
    "Courier-Oblique",
)
MIN_LEGIBLE_FONT_SIZE = 5

_TILTS = ("-0.006", "-0.003", "0", "0.003", "0.006")
_UNSUPPORTED_CHAR_PATTERN = r"[^\x20-\x7E\xA0-\xFF\n]"

# Linux and macOS font directories, and two commonly installed fonts with broad Unicode coverage.
_FONT_FOLDERS = ("/usr/share/fonts", "/Library/Fonts")
_FALLBACK_FONT_FILES = ("DejaVuSans-Oblique.ttf", "DejaVuSans.ttf")


def find_fallback_fonts() -> list[str]:
    """Return the paths of the fallback fonts installed on this machine."""
    font_paths = (
        path
        for name in _FALLBACK_FONT_FILES
        for folder in _FONT_FOLDERS
        for path in Path(folder).rglob(name)
    )
    return [str(path) for path in font_paths]


def _render_handwritten_entry(entry: Column) -> Column:
    """Build an entry's drawing commands. Unsupported characters show as '?' but copy correctly."""
    lines = F.regexp_replace(entry["lines"], _UNSUPPORTED_CHAR_PATTERN, "?")
    size = entry["size"]
    for old, new in (("\\", "\\\\"), ("(", "\\("), (")", "\\)"), ("\n", ")' (")):
        lines = F.replace(lines, F.lit(old), F.lit(new))
    actual_text = concat_for_display(
        "/ActualText <FEFF", F.hex(F.encode(entry["text"], "UTF-16BE")), "> "
    )
    return concat_for_display(
        concat_for_display(
            "q 1 ", F.col("tilt"), f" 0 1 {page.TEXT_LEFT} ", entry["top"], " cm "
        ),
        concat_for_display(
            "/Span << ",
            F.when(entry["text"].rlike(_UNSUPPORTED_CHAR_PATTERN), actual_text),
            ">> BDC ",
        ),
        concat_for_display(
            "BT ", size, " 0 0 ", size, " 0 0 Tm (", lines, ")' ET EMC Q\n"
        ),
    )


def _build_pdf_file(content: Column) -> Column:
    """Wrap a page's content stream in a PDF. It is the last object, so offsets are constant."""
    header, offsets = "%PDF-1.5\n", []
    for object_id, body in enumerate(
        page.build_page_objects(
            page.build_standard_font_entries(*STANDARD_HANDWRITING_FONTS)
        ),
        start=1,
    ):
        offsets.append(len(header))
        header += f"{object_id} 0 obj\n{body}\nendobj\n"
    trailer = page.build_xref_and_trailer([*offsets, len(header)])
    preamble = f"{header}4 0 obj\n<</Length "
    stream_start = ">>\nstream\n"
    stream_end = "\nendstream\nendobj\n"
    length = F.octet_length(content)
    xref_offset = (
        length
        + F.length(length.cast("string"))
        + len(preamble + stream_start + stream_end)
    )
    prefix = concat_for_display(preamble, length, stream_start).cast("binary")
    suffix = concat_for_display(
        stream_end, trailer, "startxref\n", xref_offset, "\n%%EOF\n"
    ).cast("binary")
    return F.concat(prefix, content, suffix)


def _render_with_embedded_fonts(
    entries: Column, font_index: Column, hands: Sequence[str], fallbacks: Sequence[str]
) -> Column:
    """Render non-null entries to a struct of `pdf` and `complete` (no glyphs are missing)."""
    fonts = [truetype.TrueTypeFont.read(path) for path in (*hands, *fallbacks)]
    font_stacks = [[font, *fonts[len(hands) :]] for font in fonts[: len(hands)]] or [
        fonts
    ]
    blank_form = page.render_blank_form()[0]
    build_pdf = embedding.embedded_pdf
    result_type = pa.struct({"pdf": pa.binary(), "complete": pa.bool_()})

    @F.arrow_udf("pdf binary, complete boolean")
    def render(forms: pa.Array, tilts: pa.Array, font_indices: pa.Array) -> pa.Array:
        rows = zip(forms.to_pylist(), tilts.to_pylist(), font_indices.to_pylist())
        return pa.array(
            [
                form and build_pdf(blank_form, form, tilt, font_stacks[i])
                for form, tilt, i in rows
            ],
            result_type,
        )

    return render(entries, "tilt", font_index)


def render_pdf_forms(
    entries: DataFrame,
    seed: int = DEFAULT_SEED,
    hands: Sequence[str] = (),
    fallbacks: Sequence[str] = (),
) -> DataFrame:
    """Render each form to a `pdf` column, using a consistent handwriting style per customer.

    `hands` are TrueType files to use instead of the standard fonts, and `fallbacks` supply glyphs
    missing from the primary font. Text is never truncated. `legible` is false if no font supports
    one of the form's characters, or if an entry had to shrink below five points to fit its box.
    """
    rng = RowRandom(seed, "customer_id")
    fields = F.col("fields")
    text_style = concat_for_display(
        f"{page.INK_COLOR} rg {page.LINE_HEIGHT} TL /",
        rng.one_of("hand", STANDARD_HANDWRITING_FONTS),
        " 1 Tf\n",
    )
    entry_commands = concat_for_display(
        text_style, F.array_join(F.transform(fields, _render_handwritten_entry), "")
    )
    content = F.concat(
        F.lit(page.render_blank_form()[0]).cast("binary"),
        F.encode(entry_commands, "ISO-8859-1"),
    )
    pdf = _build_pdf_file(F.col("drawing"))
    has_all_glyphs = ~F.array_join(fields["lines"], "").rlike(_UNSUPPORTED_CHAR_PATTERN)
    # A PDF is far larger than its compressed input row, so rebalance to avoid oversized scan tasks.
    rebalanced = entries.hint("rebalance", "application_id")
    forms = with_columns_computed_once(
        rebalanced, tilt=rng.one_of("tilt", _TILTS), fields=page.lay_out_entries()
    )
    if hands or fallbacks:
        udf_fields = F.when(~has_all_glyphs | bool(hands), fields)
        font_index = rng.below("hand", len(hands) or 1)
        forms = forms.withColumn(
            "embedded",
            _render_with_embedded_fonts(udf_fields, font_index, hands, fallbacks),
        )
        pdf = F.coalesce("embedded.pdf", pdf)
        has_all_glyphs = F.coalesce("embedded.complete", has_all_glyphs)
    is_legible = has_all_glyphs & (F.array_min(fields["size"]) >= MIN_LEGIBLE_FONT_SIZE)
    forms = forms.withColumn("drawing", content).withColumns(
        {"pdf": pdf, "legible": is_legible}
    )
    return forms.select(
        "application_id", "customer_id", file_name("pdf"), "pdf", "legible"
    )
