"""Recognise licences by their sentences.

Each sentence of a text is normalised and looked up among known licence
sentences; the sequence of identifiers found is then matched against ordered
rules, the longest first, so that the parts of one licence aren't reported as
another.  A text is read twice: line by line, and with its lines joined, so that
a notice that stands on a line of its own and a licence wrapped over many lines
are both recognised.  Every document is scanned in place; nothing is shuffled.

A null or empty text has no licence.  Repeated rows each get their result, and
an empty table an empty one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of public licences and licence notices, by identifier.
SENTENCES = {
    "rights-reserved": ["All rights reserved."],
    "mit-notice": ["Released under the MIT License.", "Licensed under the MIT License.",
                   "This project is licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "mit-condition": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "as-is-software": ["THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."],
    "apache2-notice": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the \"License\");",
                       "SPDX-License-Identifier: Apache-2.0"],
    "apache2-compliance": ["you may not use this file except in compliance with the License."],
    "apache2-copy": ["You may obtain a copy of the License at", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
                     "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0"],
    "bsd-redistribution": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd-endorsement": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "gpl2-notice": ["This work is licensed under the GNU General Public License, version 2.", "SPDX-License-Identifier: GPL-2.0-only"],
    "gpl3-notice": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only"],
    "gpl-grant": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation;"],
    "lgpl-grant": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation;",
                   "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation;"],
    "version2-or-later": ["either version 2 of the License, or (at your option) any later version."],
    "version2.1-or-later": ["either version 2.1 of the License, or (at your option) any later version."],
    "version3-or-later": ["either version 3 of the License, or (at your option) any later version."],
    "lgpl3-or-later": ["This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "agpl3-or-later": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "gpl3-or-later": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "mpl2-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "cc-by-nc4-notice": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by4-notice": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa4-notice": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain."],
}

#: Licences by the ordered sentences that make them up.  Where two rules start alike, the longer one wins.
RULES = {
    "MIT": [["mit-notice"], ["mit-grant", "mit-condition", "as-is-software"], ["mit-grant", "mit-condition"]],
    "Apache-2.0": [["apache2-notice", "apache2-compliance", "apache2-copy"], ["apache2-notice", "apache2-compliance"], ["apache2-notice"]],
    "BSD-3-Clause": [["bsd-redistribution", "bsd-source", "bsd-binary", "bsd-endorsement"]],
    "BSD-2-Clause": [["bsd-redistribution", "bsd-source", "bsd-binary"]],
    "ISC": [["isc-grant"]],
    "GPL-2.0-only": [["gpl2-notice"]],
    "GPL-3.0-only": [["gpl3-notice"]],
    # A version counts only right after the licence that it belongs to.
    "GPL-2.0-or-later": [["gpl-grant", "version2-or-later"]],
    "GPL-3.0-or-later": [["gpl3-or-later"], ["gpl-grant", "version3-or-later"]],
    "LGPL-2.0-or-later": [["lgpl-grant", "version2-or-later"]],
    "LGPL-2.1-or-later": [["lgpl-grant", "version2.1-or-later"]],
    "LGPL-3.0-or-later": [["lgpl3-or-later"], ["lgpl-grant", "version3-or-later"]],
    "AGPL-3.0-or-later": [["agpl3-or-later"]],
    "MPL-2.0": [["mpl2-notice"]],
    "CC-BY-4.0": [["cc-by4-notice"]],
    "CC-BY-NC-4.0": [["cc-by-nc4-notice"]],
    "CC-BY-SA-4.0": [["cc-by-sa4-notice"]],
    "Unlicense": [["unlicense-grant"]],
    "All-rights-reserved": [["rights-reserved"]],
}

#: Each known sentence has one of these; a text without any needs no closer look.
STEMS = r"licen[sc]e|rights\W+reserved|permission|redistribution|software"

#: A sentence ends after a mark that white space follows.  After the abbreviations in company names, it goes on
#: unless a capital follows that doesn't start another of them.
SENTENCE_END = (
    r"(?<=[.!?;:])(?:(?<!Inc\.)(?<!Corp\.)(?<!Ltd\.)(?<!Co\.)|(?=\s+(?!(?:Inc|Corp|Ltd|Co)\b)[A-Z]))\s+"
)

#: In wrapped text, an empty line ends a sentence.
PARAGRAPH_END = r"\n[ \t#*/;-]*\n"

#: So does the line break after a copyright statement: one with a year or sign, or a line that starts with it and a name.
#: If the next line starts in lower case, the sentence goes on there.
COPYRIGHT_LINE = r"(?m)^([^\n]*(?i:copyright)[ \t]*(?:\([cC]\)|©|[0-9]{4})[^\n]*|[ \t#*/;-]*Copyright[ \t]+(?:\p{Lu}|by )[^\n]*)\n(?![ \t#*/;-]*[a-z])"


#: A line break with what leads the next line.  White space before it makes no difference to a sentence.
LINE_BREAK = r"\n[\s#*/;-]*+"


def normalised(sentence: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def _normalised(sentence: Column) -> Column:
    plain = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    return F.regexp_replace(plain, "^neither the name of .{1,200}? nor the names of", "neither the name of the copyright holder nor the names of")


def _identifiers(sentences: Column) -> Column:
    """Identifiers of the known sentences, in order."""
    # Where a known sentence holds marks that end sentences, its longest part stands for it.
    known = {normalised(max(re.split(SENTENCE_END, text), key=len)): name for name, texts in SENTENCES.items() for text in texts}
    table = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    found = F.transform(sentences, lambda s: F.try_element_at(table, _normalised(s)))
    return F.filter(found, lambda name: name.isNotNull())


def _matches(identifiers: Column) -> Column:
    """Licences whose rules the sequence holds, in order; a sentence counts for one rule."""
    rules = {"".join(f"<{s}>" for s in sequence): name for name, sequences in RULES.items() for sequence in sequences}
    longest_first = sorted(rules, key=lambda r: (-r.count("<"), r))
    table = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    hits = F.regexp_extract_all(sequence, F.lit(f"({'|'.join(longest_first)})"), F.lit(1))
    return F.transform(hits, lambda rule: F.element_at(table, rule))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``licenses`` (each once) and ``sentences``, the known ones found."""
    text = F.col(text_col)
    # Comment signs at the start of a line aren't part of a sentence that goes on there.
    ended = F.regexp_replace(F.regexp_replace(text, COPYRIGHT_LINE, "$1.\n"), PARAGRAPH_END, ".\n")
    joined = F.regexp_replace(ended, LINE_BREAK, " ")
    by_line = F.flatten(F.transform(F.split(text, "\n"), lambda line: F.split(line, SENTENCE_END)))
    worth = F.coalesce(F.lower(text).rlike(STEMS), F.lit(False))
    none = F.array().cast("array<string>")
    found = docs.select(
        F.col(id_col).alias("doc_id"),
        F.when(worth, _identifiers(by_line)).otherwise(none).alias("lines"),
        F.when(worth, _identifiers(F.split(joined, SENTENCE_END))).otherwise(none).alias("flow"),
    )
    return found.select(
        "doc_id",
        F.array_distinct(F.concat(_matches(F.col("flow")), _matches(F.col("lines")))).alias("licenses"),
        F.array_union("flow", "lines").alias("sentences"),
    )
