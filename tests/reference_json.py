"""A small, slow reference reader for event lines, used only to check the Spark reader.

It accepts exactly one JSON object per line (blanks around it allowed),
single- or double-quoted strings, and returns every top-level value as text:
strings unchanged, numbers and booleans as written, null as None, nested
values as compact JSON.  A repeated key keeps its last value.
"""

from __future__ import annotations

import json

WHITESPACE = " \t\r\n"


class NotObject(ValueError):
    pass


class _Reader:
    def __init__(self, text: str):
        self.text = text
        self.pos = 0

    def skip(self):
        while self.pos < len(self.text) and self.text[self.pos] in WHITESPACE:
            self.pos += 1

    def peek(self):
        self.skip()
        if self.pos >= len(self.text):
            raise NotObject("end of text")
        return self.text[self.pos]

    def expect(self, ch):
        if self.peek() != ch:
            raise NotObject(f"expected {ch!r}")
        self.pos += 1

    def string(self):
        quote = self.peek()
        if quote not in "\"'":
            raise NotObject("expected a string")
        self.pos += 1
        out = []
        while True:
            if self.pos >= len(self.text):
                raise NotObject("unterminated string")
            ch = self.text[self.pos]
            if ch == quote:
                self.pos += 1
                return "".join(out)
            if ch == "\\":
                nxt = self.text[self.pos + 1: self.pos + 2]
                if nxt == "u":
                    out.append(chr(int(self.text[self.pos + 2: self.pos + 6], 16)))
                    self.pos += 6
                    continue
                mapping = {'"': '"', "'": "'", "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n",
                           "r": "\r", "t": "\t"}
                if nxt not in mapping:
                    raise NotObject("bad escape")
                out.append(mapping[nxt])
                self.pos += 2
                continue
            if ord(ch) < 32:
                raise NotObject("control character in string")
            out.append(ch)
            self.pos += 1

    def value(self):
        ch = self.peek()
        if ch in "\"'":
            return ("str", self.string())
        if ch == "{":
            return ("raw", json.dumps(self.obj(), separators=(",", ":"), ensure_ascii=False))
        if ch == "[":
            self.pos += 1
            items = []
            if self.peek() == "]":
                self.pos += 1
                return ("raw", "[]")
            while True:
                items.append(self.value())
                if self.peek() == ",":
                    self.pos += 1
                    continue
                self.expect("]")
                return ("raw", "[" + ",".join(v if k != "str" else json.dumps(v) for k, v in items) + "]")
        for word, kind in (("true", "raw"), ("false", "raw"), ("null", "null")):
            if self.text.startswith(word, self.pos):
                self.pos += len(word)
                return (kind, word)
        start = self.pos
        while self.pos < len(self.text) and self.text[self.pos] in "+-0123456789.eE":
            self.pos += 1
        number = self.text[start:self.pos]
        try:
            float(number)
        except ValueError as exc:
            raise NotObject("bad value") from exc
        return ("raw", number)

    def obj(self):
        self.expect("{")
        out = {}
        if self.peek() == "}":
            self.pos += 1
            return out
        while True:
            key = self.string()
            self.expect(":")
            kind, val = self.value()
            out[key] = None if kind == "null" else val
            if self.peek() == ",":
                self.pos += 1
                continue
            self.expect("}")
            return out


def read_object(line: str):
    """The line's top-level fields as text, or raise :class:`NotObject`."""
    reader = _Reader(line)
    result = reader.obj()
    reader.skip()
    if reader.pos != len(line):
        raise NotObject("text after the object")
    return result
