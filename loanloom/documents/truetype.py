"""Parse a TrueType font and subset it to the glyphs used by a document."""

from collections.abc import Iterator, Sequence
from itertools import accumulate
from pathlib import Path
from struct import pack, pack_into, unpack_from

# Tables containing the hinting programs that glyphs call. They are copied unchanged.
_HINTING_TABLES = (b"cvt ", b"fpgm", b"prep")
# Composite glyph component flags, mapped to the extra bytes each adds to the component record.
_COMPONENT_EXTRA_BYTES = {0x01: 2, 0x08: 2, 0x40: 4, 0x80: 8}
_MORE_COMPONENTS_FLAG = 0x20


def _numbers(
    data: bytes, format_char: str, count: int, offset: int = 0
) -> tuple[int, ...]:
    return unpack_from(f">{count}{format_char}", data, offset)


def _parse_cmap(cmap: bytes) -> Iterator[tuple[int, int]]:
    """Yield (code point, glyph ID) pairs from the format 4 and 12 Unicode subtables."""
    for record_index in range(*_numbers(cmap, "H", 1, 2)):
        platform_id, _, offset = unpack_from(">HHI", cmap, 4 + 8 * record_index)
        subtable_format, _, _, stride = _numbers(cmap, "H", 4, offset)
        if platform_id in (0, 3) and subtable_format == 12:
            for group_index in range(*_numbers(cmap, "I", 1, offset + 12)):
                start, end, start_glyph_id = _numbers(
                    cmap, "I", 3, offset + 16 + 12 * group_index
                )
                yield from (
                    (code, start_glyph_id + code - start)
                    for code in range(start, end + 1)
                )
        elif platform_id in (0, 3) and subtable_format == 4:
            for pos in range(offset + 14, offset + 14 + stride, 2):
                offsets = (
                    pos,
                    pos + stride + 2,
                    pos + 2 * stride + 2,
                    pos + 3 * stride + 2,
                )
                end, start, delta, range_offset = (
                    _numbers(cmap, "H", 1, i)[0] for i in offsets
                )
                glyph_ids = codes = range(start, min(end + 1, 0xFFFF))
                if range_offset and codes:
                    glyph_ids = _numbers(
                        cmap, "H", len(codes), offsets[3] + range_offset
                    )
                yield from (
                    (code, (gid + delta) & 0xFFFF)
                    for code, gid in zip(codes, glyph_ids)
                    if gid
                )


def _iter_component_offsets(outline: bytes) -> Iterator[int]:
    """Yield the byte offset of each component's glyph ID in a composite glyph."""
    offset = 10
    has_more = bool(outline) and outline[0] >= 0x80
    while has_more:
        (flags,) = _numbers(outline, "H", 1, offset)
        yield offset + 2
        offset += 6 + sum(
            extra for flag, extra in _COMPONENT_EXTRA_BYTES.items() if flags & flag
        )
        has_more = flags & _MORE_COMPONENTS_FLAG


def _pad_to_four_bytes(data: bytes) -> bytes:
    return data + bytes(-len(data) % 4)


class TrueTypeFont:
    """A font with TrueType outlines. Metrics are in thousandths of the font size."""

    def __init__(self, data: bytes):
        entries = [
            unpack_from(">4sIII", data, 12 + 16 * i)
            for i in range(*_numbers(data, "H", 1, 4))
        ]
        self._tables = tables = {
            tag: data[start : start + size] for tag, _, start, size in entries
        }
        if b"glyf" not in tables:
            raise ValueError("the font has no TrueType outlines")
        self._scale = 1000 / _numbers(tables[b"head"], "H", 1, 18)[0]
        self.bounds = [
            round(edge * self._scale) for edge in _numbers(tables[b"head"], "h", 4, 36)
        ]
        cmap_entries = _parse_cmap(tables.get(b"cmap", bytes(4)))
        self.glyphs = {
            chr(code): glyph_id for code, glyph_id in cmap_entries if glyph_id
        }

        (num_glyphs,), is_long_format = (
            _numbers(tables[b"maxp"], "H", 1, 4),
            tables[b"head"][51],
        )
        offsets = _numbers(
            tables[b"loca"], "I" if is_long_format else "H", num_glyphs + 1
        )
        self._places = offsets if is_long_format else [2 * offset for offset in offsets]
        (self._with_width,) = _numbers(tables[b"hhea"], "H", 1, 34)

    @classmethod
    def read(cls, path: str) -> "TrueTypeFont":
        """Load a font from a local `.ttf` file."""
        return cls(Path(path).read_bytes())

    def outline(self, glyph_id: int) -> bytes:
        """Return a glyph's raw outline data from the `glyf` table."""
        return self._tables[b"glyf"][
            self._places[glyph_id] : self._places[glyph_id + 1]
        ]

    def _metrics(self, glyph_id: int) -> bytes:
        """Return the packed advance width and left side bearing.

        Glyphs beyond the last full `hmtx` record reuse that record's advance width.
        """
        hmtx = self._tables[b"hmtx"]
        index = min(glyph_id, self._with_width - 1)
        bearing_offset = 4 * index + 2 + 2 * (glyph_id - index)
        return (
            hmtx[4 * index : 4 * index + 2] + hmtx[bearing_offset : bearing_offset + 2]
        )

    def width(self, glyph_id: int) -> int:
        """Return a glyph's advance width."""
        return round(_numbers(self._metrics(glyph_id), "H", 1)[0] * self._scale)

    def subset(self, glyph_ids: Sequence[int]) -> bytes:
        """Build a font file with the given glyphs, renumbered in order, plus their components."""
        glyph_ids, outlines = list(glyph_ids), []
        for glyph_id in glyph_ids:
            outline = bytearray(self.outline(glyph_id))
            for offset in _iter_component_offsets(outline):
                (component_id,) = _numbers(outline, "H", 1, offset)
                if component_id not in glyph_ids:
                    glyph_ids.append(component_id)
                pack_into(">H", outline, offset, glyph_ids.index(component_id))
            outlines.append(_pad_to_four_bytes(bytes(outline)))

        def patch_table(tag: bytes, offset: int, value: int) -> bytes:
            return (
                self._tables[tag][:offset]
                + pack(">H", value)
                + self._tables[tag][offset + 2 :]
            )

        tables = {
            tag: self._tables[tag] for tag in _HINTING_TABLES if tag in self._tables
        } | {
            b"glyf": b"".join(outlines),
            b"head": patch_table(b"head", 50, 1),
            b"hhea": patch_table(b"hhea", 34, len(glyph_ids)),
            b"hmtx": b"".join(map(self._metrics, glyph_ids)),
            b"loca": pack(
                f">{len(glyph_ids) + 1}I", 0, *accumulate(map(len, outlines))
            ),
            b"maxp": patch_table(b"maxp", 4, len(glyph_ids)),
        }
        depth = len(tables).bit_length() - 1
        directory = pack(
            ">I4H",
            0x10000,
            len(tables),
            16 << depth,
            depth,
            16 * len(tables) - (16 << depth),
        )
        body = b""
        for tag, table in sorted(tables.items()):
            checksum = (
                sum(_numbers(_pad_to_four_bytes(table), "I", (len(table) + 3) // 4))
                & 0xFFFFFFFF
            )
            directory += pack(
                ">4s3I", tag, checksum, 12 + 16 * len(tables) + len(body), len(table)
            )
            body += _pad_to_four_bytes(table)
        return directory + body
