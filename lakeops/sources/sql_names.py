"""Find table and schema references in SQL text using Spark's SQL parser."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

_ASCII_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)
_IDENTIFIER_PART_OR_COMMENT = re.compile(
    r"`((?:[^`]|``)*)`|(\w+)|--[^\n]*|/\*.*?\*/", re.DOTALL
)
_DYNAMIC_IDENTIFIER = re.compile(r"\{|(.*\.\s*)?IDENTIFIER\s*\(", re.IGNORECASE)
_SCHEMA_COMMAND = re.compile("Namespace|^Use|^ShowTables|^ShowTableExtended|^ShowViews")


class NameReference(NamedTuple):
    """A table or schema reference located at ``sql[start:end]``."""

    start: int
    end: int
    pieces: list[str]
    is_schema: bool


def find_name_references(spark: SparkSession, sql: str) -> Iterator[NameReference]:
    """Yield a statement's table and schema references, last first, or none if it fails to parse.

    Columns, aliases, literals and comments that resemble such references are ignored, as are
    ``{df}`` placeholders and ``IDENTIFIER`` clauses.
    """
    antlr = spark._jvm.org.antlr.v4.runtime
    grammar = spark._jvm.org.apache.spark.sql.catalyst.parser
    normalized_sql = re.sub("[{}]", "_", sql).translate(_ASCII_UPPER)
    lexer = grammar.SqlBaseLexer(antlr.CharStreams.fromString(normalized_sql))
    parser = grammar.SqlBaseParser(antlr.CommonTokenStream(lexer))
    lexer.removeErrorListeners()
    parser.removeErrorListeners()
    tree = parser.compoundOrSingleStatement()
    if parser.getNumberOfSyntaxErrors():
        return
    nodes = antlr.tree.Trees.findAllRuleNodes(
        tree, parser.getRuleIndex("identifierReference")
    )
    for node in reversed(nodes):
        start = node.getStart().getStartIndex()
        end = node.getStop().getStopIndex() + 1
        if not _DYNAMIC_IDENTIFIER.match(sql, start, end):
            matches = _IDENTIFIER_PART_OR_COMMENT.finditer(sql, start, end)
            parts = [m[m.lastindex].replace("``", "`") for m in matches if m.lastindex]
            parent_type = node.getParent().getClass().getSimpleName()
            yield NameReference(
                start, end, parts, bool(_SCHEMA_COMMAND.search(parent_type))
            )
