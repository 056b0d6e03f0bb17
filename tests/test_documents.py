"""Tests for loan document generation and storage. All customers and forms are synthetic."""

import hashlib
import re
import zlib

import pytest

from loanloom.documents import descriptions, forms, queries
from loanloom.documents.pdf import find_fallback_fonts, render_pdf_forms
from loanloom.documents.truetype import TrueTypeFont
from loanloom.sources.tables import read_table
from tests.support import assert_same_rows, make_dataframe, records, to_sorted_tuples


def entries(spark, name="Zoë 😀", **overrides):
    customer = {"customer_id": "c1", "first_name": name, "phone": "(555) 0100\\"}
    rows = [{"application_id": "a1", "customer_id": "c1", **overrides}]
    applications_df = make_dataframe(spark, "loan_applications", rows)
    return forms.build_form_entries(
        make_dataframe(spark, "customers", [customer]), applications_df
    )


def test_stored_form_is_fetched_by_name_and_overwritten_on_rerun(spark, tmp_path):
    forms_dir = str(tmp_path / "forms")
    forms.store_documents(
        forms.render_text_forms(entries(spark, application_id="old")), forms_dir
    )
    entries_df = entries(
        spark,
        loan_amount="-1234.5",
        description=" a\n\tb ",
        application_date="2025-01-02",
    )
    forms.store_documents(forms.render_text_forms(entries_df), forms_dir)
    assert (
        forms.fetch_document(spark, forms_dir, "loan_application_old.txt").count() == 0
    )
    (document,) = forms.fetch_document(
        spark, forms_dir, "loan_application_a1.txt"
    ).collect()
    assert document.form.split("\n") == [
        "LOAN APPLICATION FORM",
        "Personal Information",
        "Full Name: Zoë 😀 ",
        "Email: ",
        "Phone Number: (555) 0100\\",
        "Application Details",
        "Application Date: 2025-01-02",
        "Product Type: ",
        "Sub-product: ",
        "Requested Amount: $-1,234.50",
        "Loan Description: a b",
        "Application Channel: ",
        "INTERNAL USE ONLY - CONFIDENTIAL",
    ]


def extract_content_stream(pdf: bytes) -> str:
    """Return the page content stream, resolving objects through the xref table as a viewer does."""
    text = pdf.decode("latin-1")
    assert text.startswith("%PDF-") and "/Count 1>>" in text
    xref = text[int(re.search(r"startxref\n(\d+)\n%%EOF\n\Z", text)[1]) :]
    offsets = [int(offset) for offset in re.findall(r"(\d{10}) 00000 n \n", xref)]
    assert xref.startswith(f"xref\n0 {len(offsets) + 1}\n")
    assert all(
        text.startswith(f"{n} 0 obj", start) for n, start in enumerate(offsets, start=1)
    )
    length, rest = re.search(
        r"(?s)/Length (\d+)>>\nstream\n(.*)", text[offsets[3] :]
    ).groups()
    assert rest[int(length) :].startswith("\nendstream")
    return rest[: int(length)]


def extract_text_entries(content_stream: str) -> list[tuple[float, list[str]]]:
    """Return the font size and text lines of each form entry."""
    line_pattern = re.compile(r"\(((?:[^\\()]|\\.)*)\)'")
    return [
        (
            float(font_size),
            [re.sub(r"\\(.)", r"\1", line) for line in line_pattern.findall(body)],
        )
        for font_size, body in re.findall(
            r"BT (\S+) 0 0 \S+ 0 0 Tm (.*) ET EMC", content_stream
        )
    ]


@pytest.mark.parametrize(
    "description",
    [
        "",
        "Short (and) \\ sweet.",
        "Many words to wrap. " * 30,
        "very long " * 3000,
        "x" * 500,
    ],
    ids=len,
)
def test_pdf_is_well_formed_and_full_description_fits_text_box(spark, description):
    row = render_pdf_forms(
        entries(spark, loan_amount=1234, description=description)
    ).first()
    assert row.file_name == "loan_application_a1.pdf" and not row.legible
    content_stream = extract_content_stream(bytes(row.pdf))
    text_entries = extract_text_entries(content_stream)
    assert [lines for _, lines in text_entries[:3]] == [
        ["Zoë ? "],
        [""],
        ["(555) 0100\\"],
    ]
    assert "Zoë 😀 ".encode("utf-16-be").hex().upper() in content_stream
    assert text_entries[6][1] == ["$1,234.00"]
    font_size, lines = text_entries[-1]
    assert "".join(lines).replace(" ", "") == description.replace(" ", "")
    assert (
        font_size > 0
        and font_size * 1.25 * len(lines) < 190
        and font_size * 0.6 * max(map(len, lines)) <= 468
    )


@pytest.fixture
def font_file() -> str:
    return (find_fallback_fonts() or pytest.skip("needs an installed DejaVu font"))[-1]


def test_custom_font_is_embedded_as_subset_of_used_glyphs(spark, font_file):
    row = render_pdf_forms(entries(spark, "Жж Ωλ ő"), hands=[font_file]).first()
    hex_codes = re.search(r"<(\w+)> Tj", extract_content_stream(bytes(row.pdf)))[1]
    subset_ids = [int(hex_codes[i : i + 4], 16) for i in range(0, len(hex_codes), 4)]
    font_bytes = zlib.decompress(
        re.search(rb"(?s)/FlateDecode.*?stream\n(.*)", row.pdf)[1]
    )
    full_font = TrueTypeFont.read(font_file)
    subset_font = TrueTypeFont(font_bytes)
    assert row.legible and len(row.pdf) < 12_000
    for subset_id, glyph_id in zip(subset_ids, map(full_font.glyphs.get, "Жж Ωλ ")):
        assert subset_font.outline(subset_id).rstrip(b"\0") == full_font.outline(
            glyph_id
        ).rstrip(b"\0")
        assert subset_font.width(subset_id) == full_font.width(glyph_id)
    # The last letter is a composite of two glyphs; the first one's ID follows the bounding box.
    subset_outline, original_outline = (
        font.outline(int.from_bytes(font.outline(glyph_id)[12:14])).rstrip(b"\0")
        for font, glyph_id in (
            (subset_font, subset_ids[6]),
            (full_font, full_font.glyphs["ő"]),
        )
    )
    assert subset_outline and subset_outline == original_outline


@pytest.mark.parametrize(
    "name, description, embedded, legible",
    [
        ("Zoë", "", False, True),
        ("Жан", "", True, True),
        ("漢", "", True, False),
        ("Al", "w " * 3000, False, False),
    ],
    ids=["standard", "fallback", "in no font", "too small"],
)
def test_uses_fallback_font_when_needed_and_flags_illegible_forms(
    spark, font_file, name, description, embedded, legible
):
    row = render_pdf_forms(
        entries(spark, name, description=description), fallbacks=[font_file]
    ).first()
    assert (b"/FontFile2" in row.pdf, row.legible) == (embedded, legible)


def test_fallback_descriptions_are_idempotent(spark, messy):
    first_pass_df = descriptions.with_fallback_descriptions(
        read_table(spark, messy, "loan_applications")
    )
    second_pass_df = descriptions.with_fallback_descriptions(first_pass_df)
    assert_same_rows(
        second_pass_df.drop("is_fallback"), first_pass_df.drop("is_fallback")
    )


def test_drafts_include_available_fields_in_two_or_three_sentences(spark, messy):
    drafts = records(queries.loan_description_drafting(spark, messy))
    assert len(drafts) == read_table(spark, messy, "loan_applications").count()
    assert {len(re.findall(r"\.(?: |$)", row["description"])) for row in drafts} == {
        2,
        3,
    }
    for row in drafts:
        text = row["description"]
        amount = row["loan_amount"] or 0
        assert "null" not in text
        assert (row["product_type"] or "").strip() in text and (
            row["sub_product"] or ""
        ) in text
        assert f"${amount:,.2f}" in text if amount > 0 else "$" not in text


def test_directory_listing_includes_empty_hidden_and_nested_files(spark, tmp_path):
    contents = {
        "loan_application_a1.txt": "é".encode(),
        "a=b/re done/loan_application_a2.txt": b"",
        "a=b/_stray.gz": b"\xff\x00",
    }
    for path, content in contents.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    listing_df = queries.application_file_listing(spark, str(tmp_path))
    assert to_sorted_tuples(
        listing_df.select("folder", "file_name", "size_bytes", "application_id")
    ) == [
        ("", "loan_application_a1.txt", 2, "a1"),
        ("a=b", "_stray.gz", 2, None),
        ("a=b/re done", "loan_application_a2.txt", 0, "a2"),
    ]
    for row in records(listing_df):
        assert row["md5"] == hashlib.md5(contents[row["file_path"]]).hexdigest()
        mtime = (tmp_path / row["file_path"]).stat().st_mtime
        assert row["updated_at"].timestamp() == pytest.approx(mtime, abs=0.001)
