"""Minimal Avro object-container codec for single-message payloads.

Each topic message carries one complete Avro object container file (magic,
metadata map with the writer schema and codec, sync marker, data blocks).
Spark's ``from_avro`` expects a bare datum and cannot read this framing, so
the ingest and publish jobs call these helpers from ``mapInArrow`` tasks.

Only what the service's records use is supported: records whose fields are
null, boolean, int, long, float, double, bytes, string, arrays of those, and
unions of null with one of those, under the ``null`` codec.  Anything else is
reported as undecodable rather than guessed at.
"""

from __future__ import annotations

import hashlib
import json
import struct

MAGIC = b"Obj\x01"
SYNC_SIZE = 16

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")


class AvroDecodeError(ValueError):
    """A payload that is not one complete, supported Avro container."""


# ---------------------------------------------------------------- low level


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    if pos < len(buf) and buf[pos] < 0x80:
        b = buf[pos]
        return (b >> 1) ^ -(b & 1), pos + 1
    shift = 0
    acc = 0
    end = len(buf)
    while True:
        if pos >= end:
            raise AvroDecodeError("truncated varint")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise AvroDecodeError("varint too long")
    return (acc >> 1) ^ -(acc & 1), pos


def _read_raw(buf: bytes, pos: int) -> tuple[bytes, int]:
    n, pos = _read_long(buf, pos)
    if n < 0:
        raise AvroDecodeError("negative length")
    end = pos + n
    if end > len(buf):
        raise AvroDecodeError("truncated bytes")
    return buf[pos:end], end


def _read_string(buf: bytes, pos: int) -> tuple[str, int]:
    raw, pos = _read_raw(buf, pos)
    try:
        return raw.decode("utf-8"), pos
    except UnicodeDecodeError as exc:
        raise AvroDecodeError("invalid utf-8") from exc


def _write_long(n: int, out: bytearray) -> None:
    z = (n << 1) ^ (n >> 63)
    z &= 0xFFFFFFFFFFFFFFFF
    while z & ~0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)


def _write_raw(data: bytes, out: bytearray) -> None:
    _write_long(len(data), out)
    out += data


# ---------------------------------------------------------------- schemas


def _type_name(t) -> str:
    if isinstance(t, str):
        return t
    if isinstance(t, dict):
        return t.get("type", "?")
    if isinstance(t, list):
        return "union"
    return "?"


def _plain_type(t):
    """A type without the properties that don't change how its values are written."""
    if isinstance(t, list):
        return [_plain_type(b) for b in t]
    if isinstance(t, dict) and t.get("type") == "array":
        return {"type": "array", "items": _plain_type(t.get("items"))}
    if isinstance(t, dict) and t.get("type") in PRIMITIVES:
        return t["type"]
    return t


def _reader(t):
    """Return a function ``(buf, pos) -> (value, pos)`` for an Avro type."""
    if isinstance(t, dict) and isinstance(t.get("type"), str) and t["type"] in PRIMITIVES:
        t = t["type"]
    if t == "null":
        return lambda buf, pos: (None, pos)
    if t == "boolean":

        def read_bool(buf, pos):
            if pos >= len(buf):
                raise AvroDecodeError("truncated boolean")
            return buf[pos] != 0, pos + 1

        return read_bool
    if t == "int":

        def read_int(buf, pos):
            v, pos = _read_long(buf, pos)
            if not -(2**31) <= v < 2**31:
                raise AvroDecodeError("int out of range")
            return v, pos

        return read_int
    if t == "long":
        return _read_long
    if t in ("float", "double"):
        size, fmt = (4, "<f") if t == "float" else (8, "<d")

        def read_float(buf, pos):
            if pos + size > len(buf):
                raise AvroDecodeError("truncated float")
            return struct.unpack_from(fmt, buf, pos)[0], pos + size

        return read_float
    if t == "bytes":
        return _read_raw
    if t == "string":
        return _read_string
    if isinstance(t, dict) and t.get("type") == "array":
        return _array_reader(_reader(t.get("items")))
    if isinstance(t, list):
        return _union_reader([_reader(b) for b in t])
    raise AvroDecodeError(f"unsupported type {_type_name(t)}")


def _array_reader(item):
    def read_array(buf, pos):
        out = []
        while True:
            n, pos = _read_long(buf, pos)
            if n == 0:
                return out, pos
            if n < 0:
                n = -n
                _, pos = _read_long(buf, pos)  # block size in bytes, not needed
            for _ in range(n):
                v, pos = item(buf, pos)
                out.append(v)

    return read_array


def _union_reader(branches):
    def read_union(buf, pos):
        i, pos = _read_long(buf, pos)
        if not 0 <= i < len(branches):
            raise AvroDecodeError("union branch out of range")
        return branches[i](buf, pos)

    return read_union


# Types whose values can be read as another one, and how.
WIDENED = {
    ("int", "long"): int, ("int", "float"): float, ("long", "float"): float, ("int", "double"): float, ("long", "double"): float,
    ("float", "double"): float, ("string", "bytes"): str.encode, ("bytes", "string"): bytes.decode,
}


def _resolved(written, wanted):
    """Like ``_reader`` of the ``written`` type, giving values of the ``wanted`` one.

    Which branch of a union a value has shows only when it is read, so a null is refused
    there if the reader wants none.
    """
    written, wanted = _plain_type(written), _plain_type(wanted)
    if written == wanted:
        return _reader(written)
    if isinstance(written, list):
        return _union_reader([_resolved_or_refused(b, wanted) for b in written])
    if isinstance(wanted, list):
        fitting = [b for b in wanted if b == written] or [b for b in wanted if (_type_name(written), _type_name(b)) in WIDENED]
        if fitting:
            return _resolved(written, fitting[0])
    if isinstance(written, dict) and isinstance(wanted, dict) and written.get("type") == wanted.get("type") == "array":
        return _array_reader(_resolved(written.get("items"), wanted.get("items")))
    convert = WIDENED.get((written, wanted)) if isinstance(written, str) and isinstance(wanted, str) else None
    if convert is None:
        raise AvroDecodeError(f"{_type_name(written)} can't be read as {_type_name(wanted)}")
    read = _reader(written)

    def read_widened(buf, pos):
        value, pos = read(buf, pos)
        try:
            return convert(value), pos
        except UnicodeDecodeError as exc:
            raise AvroDecodeError("invalid utf-8") from exc

    return read_widened


def _resolved_or_refused(written, wanted):
    try:
        return _resolved(written, wanted)
    except AvroDecodeError as exc:
        reason = str(exc)

        def refuse(buf, pos):
            raise AvroDecodeError(reason)

        return refuse


def _writer(t):
    """Return a function ``(value, out) -> None`` for an Avro type."""
    if isinstance(t, dict) and isinstance(t.get("type"), str) and t["type"] in PRIMITIVES:
        t = t["type"]
    if t == "null":
        return lambda v, out: None
    if t == "boolean":
        return lambda v, out: out.append(1 if v else 0)
    if t in ("int", "long"):
        return lambda v, out: _write_long(int(v), out)
    if t == "float":
        return lambda v, out: out.extend(struct.pack("<f", v))
    if t == "double":
        return lambda v, out: out.extend(struct.pack("<d", v))
    if t == "bytes":
        return lambda v, out: _write_raw(bytes(v), out)
    if t == "string":
        return lambda v, out: _write_raw(v.encode("utf-8"), out)
    if isinstance(t, dict) and t.get("type") == "array":
        item = _writer(t.get("items"))

        def write_array(v, out):
            if v:
                _write_long(len(v), out)
                for x in v:
                    item(x, out)
            _write_long(0, out)

        return write_array
    if isinstance(t, list):
        names = [_type_name(b) for b in t]
        writers = [_writer(b) for b in t]

        def write_union(v, out):
            i = names.index("null") if v is None and "null" in names else next(
                k for k, n in enumerate(names) if n != "null"
            )
            _write_long(i, out)
            writers[i](v, out)

        return write_union
    raise ValueError(f"unsupported type {_type_name(t)}")


class RecordCodec:
    """Reads and writes containers of one expected record type.

    ``fields`` is the reader's view: ``[(name, avro_type), ...]``.  A message is read by the
    schema in its header, a record of the same name.  Fields are matched by name, or by one
    of their ``aliases``, never by place; others are skipped.  A field may be nullable for
    the writer or have a narrower type there, and one that the writer lacks takes its value
    from ``defaults``.
    """

    def __init__(self, name: str, fields: list[tuple[str, object]], namespace: str | None = None,
                 aliases: dict[str, list[str]] | None = None, defaults: dict[str, object] | None = None):
        self.name = name
        self.fields = fields
        self.aliases, self.defaults = aliases or {}, defaults or {}
        self.field_names = [f for f, _ in fields]
        schema = {"type": "record", "name": name}
        if namespace:
            schema["namespace"] = namespace
        schema["fields"] = [{"name": f, "type": t} | {k: v[f] for k, v in (("aliases", self.aliases), ("default", self.defaults)) if f in v}
                            for f, t in fields]
        self.schema_text = json.dumps(schema, separators=(",", ":"))
        self._writers = [_writer(t) for _, t in fields]
        self._sync = hashlib.md5(self.schema_text.encode("utf-8")).digest()
        self._readers: dict[bytes, tuple] = {}
        # Header bytes before the sync marker, for writers seen before: a
        # container starting with one of them skips metadata parsing.
        self._known_headers: dict[bytes, tuple] = {}

    # -- decoding
    def _record_reader(self, schema_raw: bytes):
        cached = self._readers.get(schema_raw)
        if cached is not None:
            return cached
        try:
            schema = json.loads(schema_raw.decode("utf-8"))
        except (UnicodeDecodeError, ValueError, RecursionError) as exc:
            raise AvroDecodeError("unreadable writer schema") from exc
        if not isinstance(schema, dict) or schema.get("type") != "record":
            raise AvroDecodeError("writer schema is not a record")
        full = schema.get("name")
        if not isinstance(full, str) or full.rsplit(".", 1)[-1] != self.name:
            raise AvroDecodeError(f"writer record {full!r} is not {self.name}")
        wfields = schema.get("fields")
        if not isinstance(wfields, list) or not all(isinstance(f, dict) and isinstance(f.get("name"), str) for f in wfields):
            raise AvroDecodeError("writer schema has no readable fields")
        places = {f["name"]: i for i, f in enumerate(wfields)}
        readers, order, constants = [None] * len(wfields), [], []
        for name, kind in self.fields:
            place = next((places[n] for n in [name, *self.aliases.get(name, [])] if n in places), None)
            if place is not None:
                readers[place] = _resolved(wfields[place].get("type"), kind)
                order.append(place)
            elif name in self.defaults:
                order.append(len(wfields) + len(constants))
                constants.append(self.defaults[name])
            else:
                raise AvroDecodeError(f"writer schema lacks the field {name!r}")
        readers = [r or _reader(f.get("type")) for r, f in zip(readers, wfields)]
        readers = readers, None if order == list(range(len(wfields))) else order, constants
        if len(self._readers) < 64:
            self._readers[schema_raw] = readers
        return readers

    def decode(self, buf: bytes) -> list[tuple]:
        """Decode a whole container into a list of field tuples.

        Raises ``AvroDecodeError`` unless every byte is consumed by a valid
        header followed by complete blocks.
        """
        readers = None
        for prefix, known in self._known_headers.items():
            if buf.startswith(prefix) and len(buf) >= len(prefix) + SYNC_SIZE:
                readers, pos = known, len(prefix)
                sync = buf[pos : pos + SYNC_SIZE]
                pos += SYNC_SIZE
                break
        if readers is None:
            meta, sync, pos = read_header(buf)
            codec = meta.get("avro.codec", b"null")
            if codec != b"null":
                raise AvroDecodeError(f"unsupported codec {codec!r}")
            if "avro.schema" not in meta:
                raise AvroDecodeError("no writer schema")
            readers = self._record_reader(meta["avro.schema"])
            if len(self._known_headers) < 8:
                self._known_headers[buf[: pos - SYNC_SIZE]] = readers
        rows = []
        readers, order, constants = readers
        end = len(buf)
        while pos < end:
            count, pos = _read_long(buf, pos)
            size, pos = _read_long(buf, pos)
            if count < 0 or size < 0:
                raise AvroDecodeError("negative block header")
            block_end = pos + size
            if block_end + SYNC_SIZE > end:
                raise AvroDecodeError("truncated block")
            for _ in range(count):
                vals = []
                for r in readers:
                    v, pos = r(buf, pos)
                    vals.append(v)
                vals += constants
                rows.append(tuple(vals) if order is None else tuple(vals[i] for i in order))
            if pos != block_end:
                raise AvroDecodeError("block size mismatch")
            if buf[pos : pos + SYNC_SIZE] != sync:
                raise AvroDecodeError("sync marker mismatch")
            pos += SYNC_SIZE
        return rows

    # -- encoding
    def encode(self, records) -> bytes:
        """One container with the null codec holding ``records`` in one block."""
        out = bytearray(MAGIC)
        _write_long(2, out)
        _write_raw(b"avro.schema", out)
        _write_raw(self.schema_text.encode("utf-8"), out)
        _write_raw(b"avro.codec", out)
        _write_raw(b"null", out)
        _write_long(0, out)
        out += self._sync
        body = bytearray()
        n = 0
        for rec in records:
            for w, v in zip(self._writers, rec):
                w(v, body)
            n += 1
        if n:
            _write_long(n, out)
            _write_long(len(body), out)
            out += body
            out += self._sync
        return bytes(out)


def read_metadata(buf: bytes) -> tuple[dict[str, bytes], int]:
    """Parse magic and the metadata map; return (meta, position after the map)."""
    if buf[:4] != MAGIC:
        raise AvroDecodeError("bad magic")
    pos = 4
    meta: dict[str, bytes] = {}
    while True:
        n, pos = _read_long(buf, pos)
        if n == 0:
            break
        if n < 0:
            n = -n
            _, pos = _read_long(buf, pos)
        for _ in range(n):
            k, pos = _read_string(buf, pos)
            v, pos = _read_raw(buf, pos)
            meta[k] = v
    return meta, pos


def read_header(buf: bytes) -> tuple[dict[str, bytes], bytes, int]:
    """Parse magic, metadata map and sync marker; return (meta, sync, pos)."""
    meta, pos = read_metadata(buf)
    if pos + SYNC_SIZE > len(buf):
        raise AvroDecodeError("truncated sync marker")
    return meta, buf[pos : pos + SYNC_SIZE], pos + SYNC_SIZE


def writer_schema(buf: bytes) -> str | None:
    """The ``avro.schema`` metadata text, or None if magic or metadata are unreadable."""
    try:
        meta, _ = read_metadata(buf)
        raw = meta.get("avro.schema")
        return None if raw is None else raw.decode("utf-8")
    except (AvroDecodeError, UnicodeDecodeError):
        return None


# The record types carried by the service's topics (field order as written).
PLAYED = RecordCodec(
    "Played",
    [("sequence", "int"), ("customerId", "string"), ("title", "string"), ("artist", "string"), ("album", "string")],
    namespace="media.events",
)
# Plays as producers of any time wrote them: the artist was once called performer, and older
# ones knew no album.
PLAYED_BY_ANY = RecordCodec(
    "Played",
    [("sequence", "long"), *[(f, ["null", "string"]) for f in ("customerId", "title", "artist", "album")]],
    namespace="media.events", aliases={"artist": ["performer"]}, defaults={"album": None},
)
CUSTOMER = RecordCodec(
    "Customer", [("name", "string"), ("id", "string"), ("country", "string")], namespace="media.events"
)
TEXT = RecordCodec("Text", [("elem", {"type": "array", "items": "string"})], namespace="media.events")
