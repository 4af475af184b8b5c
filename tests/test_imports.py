"""The bid-log library stands without the text operators."""

import ast
from pathlib import Path

import bidlens

ROOT = Path(bidlens.__file__).parent


def test_nothing_outside_imports_the_text_operators():
    for path in ROOT.rglob("*.py"):
        if "llm" in path.relative_to(ROOT).parts:
            continue
        for node in ast.walk(ast.parse(path.read_text())):
            names = [a.name for a in node.names] if isinstance(node, ast.Import) else [getattr(node, "module", None) or ""]
            if isinstance(node, (ast.Import, ast.ImportFrom)):
                assert not any(n.startswith("bidlens.llm") for n in names), path
