"""Reading ZIP files in place: directory first, then byte ranges.

Web archives travel as ZIP packages whose members are stored, not
compressed, so a record inside a member can be read at its offset without
unpacking anything.  Only the directory, the index and the records asked for
are read.
"""

from __future__ import annotations

import struct
from typing import NamedTuple

END, END64, LOCATOR64, ENTRY, LOCAL = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04"
FULL16, FULL32 = 0xFFFF, 0xFFFFFFFF


class Member(NamedTuple):
    name: str
    method: int
    size: int
    packed_size: int
    header: int


class ZipPackage:
    """Members of a ZIP file on any source with ``size()`` and ``read_at(length, offset)``."""

    def __init__(self, source):
        self.source = source
        self.members = {m.name: m for m in self._directory()}

    def _read(self, length: int, offset: int) -> bytes:
        data = self.source.read_at(length, offset)
        if len(data) != length:
            raise ValueError(f"the file ends before byte {offset + length}")
        return data

    def _directory(self) -> list[Member]:
        size = self.source.size()
        tail_at = max(0, size - 22 - FULL16 - 20)
        tail = self._read(size - tail_at, tail_at)
        at = tail.rfind(END)
        while at >= 0 and (at + 22 > len(tail) or at + 22 + struct.unpack_from("<H", tail, at + 20)[0] != len(tail)):
            at = tail.rfind(END, 0, at)  # the signature also occurs in comments and data
        if at < 0:
            raise ValueError("not a ZIP file: no end of central directory")
        count, length, start = struct.unpack_from("<HII", tail, at + 10)
        if at >= 20 and tail[at - 20:at - 16] == LOCATOR64:
            end64 = self._read(56, struct.unpack_from("<Q", tail, at - 12)[0])
            if end64[:4] != END64:
                raise ValueError("the ZIP64 locator points to no directory end")
            count, length, start = struct.unpack_from("<QQQ", end64, 32)
        entries, at, found = self._read(length, start), 0, []
        for _ in range(count):
            if entries[at:at + 4] != ENTRY:
                raise ValueError("damaged central directory")
            flags, method = struct.unpack_from("<HH", entries, at + 8)
            packed, size, names, extras, comment = struct.unpack_from("<IIHHH", entries, at + 20)
            header = struct.unpack_from("<I", entries, at + 42)[0]
            name = entries[at + 46:at + 46 + names].decode("utf-8" if flags & 0x800 else "cp437")
            size, packed, header = self._wide(entries[at + 46 + names:at + 46 + names + extras], size, packed, header)
            found.append(Member(name, method, size, packed, header))
            at += 46 + names + extras + comment
        return found

    @staticmethod
    def _wide(extra: bytes, *numbers: int) -> list[int]:
        """The numbers, with those too large for 32 bits taken from the ZIP64 extra field."""
        wide, at = b"", 0
        while at + 4 <= len(extra):
            kind, length = struct.unpack_from("<HH", extra, at)
            if kind == 1:
                wide = extra[at + 4:at + 4 + length]
            at += 4 + length
        result, at = [], 0
        for number in numbers:
            if number == FULL32 and at + 8 <= len(wide):
                number = struct.unpack_from("<Q", wide, at)[0]
                at += 8
            result.append(number)
        return result

    def start(self, name: str) -> int:
        """Offset of a stored member's first byte in the file."""
        member = self.members[name]
        if member.method != 0:
            raise ValueError(f"{name} is compressed in the package; its records cannot be read in place")
        header = self._read(30, member.header)
        if header[:4] != LOCAL:
            raise ValueError(f"no local header for {name}")
        return member.header + 30 + sum(struct.unpack_from("<HH", header, 26))

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Bytes of a stored member, all of them or a range."""
        length = self.members[name].size - offset if length is None else length
        return self._read(length, self.start(name) + offset)
