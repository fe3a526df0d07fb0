"""Licence statements in texts, recognised sentence by sentence with DataFrame operations only.

Texts are cut into sentences, which go on across wrapped lines. Those that speak of licensing are normalised
and searched for the wordings in a table of known licence sentences. The identifiers that a document's sentences give, in order, are then matched
against licence rules, from the most specific to the most general; what one rule explains no later rule
sees. Sentences about licensing that the table doesn't know are reported as such.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm.common import documents

#: Names of licences as statements give them, after normalisation, with their SPDX identifiers.
NAMES = {
    "apache license version 2.0": "Apache-2.0", "apache license 2.0": "Apache-2.0", "apache 2.0 license": "Apache-2.0", "apache-2.0": "Apache-2.0",
    "mit license": "MIT", "mit": "MIT", "isc license": "ISC", "isc": "ISC",
    "bsd license": "BSD", "2-clause bsd license": "BSD-2-Clause", "bsd-2-clause": "BSD-2-Clause",
    "3-clause bsd license": "BSD-3-Clause", "new bsd license": "BSD-3-Clause", "bsd-3-clause": "BSD-3-Clause",
    "gnu general public license version 2": "GPL-2.0", "gnu general public license version 3": "GPL-3.0", "gnu general public license": "GPL",
    "gpl-2.0": "GPL-2.0", "gpl-3.0": "GPL-3.0", "gpl-2.0-only": "GPL-2.0", "gpl-2.0-or-later": "GPL-2.0", "gpl-3.0-only": "GPL-3.0", "gpl-3.0-or-later": "GPL-3.0", "gplv2": "GPL-2.0", "gplv3": "GPL-3.0",
    "gnu lesser general public license version 2.1": "LGPL-2.1", "gnu lesser general public license version 3": "LGPL-3.0",
    "gnu affero general public license version 3": "AGPL-3.0", "agpl-3.0": "AGPL-3.0",
    "boost software license version 1.0": "BSL-1.0", "bsl-1.0": "BSL-1.0", "zlib license": "Zlib", "zlib": "Zlib",
    "mozilla public license version 2.0": "MPL-2.0", "mozilla public license 2.0": "MPL-2.0", "mpl-2.0": "MPL-2.0", "eclipse public license 2.0": "EPL-2.0",
    "cc0 1.0": "CC0-1.0", "cc by 4.0": "CC-BY-4.0", "cc by-sa 4.0": "CC-BY-SA-4.0", "cc by-nc 4.0": "CC-BY-NC-4.0", "cc by-nd 4.0": "CC-BY-ND-4.0",
    "cc by-nc-sa 4.0": "CC-BY-NC-SA-4.0", "cc by-nc-nd 4.0": "CC-BY-NC-ND-4.0", "cc by 3.0": "CC-BY-3.0", "cc by-sa 3.0": "CC-BY-SA-3.0",
    "creative commons attribution 4.0 international license": "CC-BY-4.0", "creative commons attribution-sharealike 4.0 international license": "CC-BY-SA-4.0",
    "creative commons attribution-noncommercial 4.0 international license": "CC-BY-NC-4.0",
}
#: Sentences of licence texts and notices, normalised, with an identifier for each. Openings that name a product or holder are left off.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and/or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "mit-warranty",
    "in no event shall the authors or copyright holders be liable for any claim damages or other liability": "mit-liability",
    "permission to use copy modify and/or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "the software is provided as is and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness": "isc-warranty",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution": "bsd-binary",
    "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorse",
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed": "bsd-warranty",
    "in no event shall the copyright holder or contributors be liable": "bsd-liability",
    "in no event shall the copyright owner or contributors be liable": "bsd-liability",
    "you may not use this file except in compliance with the license": "apache-comply",
    "you may obtain a copy of the license at": "apache-copy",
    "www.apache.org/licenses/license-2.0": "apache-link",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied": "apache-warranty",
    "see the license for the specific language governing permissions and limitations under the license": "apache-see",
    "free software you can redistribute it and/or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "gpl3-grant",
    "free software you can redistribute it and/or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version": "gpl2-grant",
    "free software you can redistribute it and/or modify it under the terms of the gnu general public license version 2 as published by the free software foundation": "gpl2-grant",
    "free software you can redistribute it and/or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2.1 of the license or at your option any later version": "lgpl21-grant",
    "free software you can redistribute it and/or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version": "lgpl3-grant",
    "free software you can redistribute it and/or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version": "agpl3-grant",
    "see the gnu lesser general public license for more details": "gpl-see",
    "see the gnu affero general public license for more details": "gpl-see",
    "you should have received a copy of the gnu lesser general public license along with": "gpl-copy",
    "you should have received a copy of the gnu affero general public license along with": "gpl-copy",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions": "zlib-grant",
    "apache license version 2.0 january 2004": "apache-title",
    "but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose": "gpl-warranty",
    "see the gnu general public license for more details": "gpl-see",
    "you should have received a copy of the gnu general public license along with": "gpl-copy",
    "this source code form is subject to the terms of the mozilla public license version 2.0": "mpl2-grant",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "all rights reserved": "reserved",
}
#: Licence rules over the identifiers' sequence, in order: a pattern of ";id;id;" and the licence it means.
RULES = (
    (";mit-grant;(mit-notice;)?(mit-warranty;)?(mit-liability;)?", "MIT"),
    (";isc-grant;(mit-warranty;|isc-warranty;)?", "ISC"),
    (";(reserved;)?bsd-grant;bsd-source;bsd-binary;bsd-endorse;(bsd-warranty;)?(bsd-liability;)?", "BSD-3-Clause"),
    (";(reserved;)?bsd-grant;bsd-source;(bsd-binary;)?(bsd-warranty;)?(bsd-liability;)?", "BSD-2-Clause"),
    (";(under=Apache-2.0;)?apache-comply;(apache-copy;)?(apache-link;)?(apache-warranty;)?(apache-see;)?", "Apache-2.0"),
    (";gpl3-grant;(gpl-warranty;)?(gpl-see;)?(gpl-copy;)?", "GPL-3.0"),
    (";gpl2-grant;(gpl-warranty;)?(gpl-see;)?(gpl-copy;)?", "GPL-2.0"),
    (";lgpl21-grant;(gpl-warranty;)?(gpl-see;)?(gpl-copy;)?", "LGPL-2.1"),
    (";lgpl3-grant;(gpl-warranty;)?(gpl-see;)?(gpl-copy;)?", "LGPL-3.0"),
    (";agpl3-grant;(gpl-warranty;)?(gpl-see;)?(gpl-copy;)?", "AGPL-3.0"),
    (";apache-title;", "Apache-2.0"),
    (";zlib-grant;", "Zlib"),
    (";mpl2-grant;", "MPL-2.0"),
    (";unlicense-grant;", "Unlicense"),
    *((f";under={name};", name) for name in dict.fromkeys(NAMES.values())),
    (";reserved;", "proprietary"),
)
_CUE = r"(?i)licen[sc]e|copyright|permission|warrant|redistribut|public domain|all rights reserved|free software"
#: Ends of sentences: marks, except after a short "version", and lines without letters and digits. Other line breaks are wraps.
_ENDS = r"(?<=[.!?])(?<![ (][vV]\.)\s+|\n[^\p{L}\p{N}\n]*\n"
#: A line with an SPDX identifier ends at its line break.
_SPDX = r"(?i)(spdx-licen[sc]e-identifier:[^\n]*)"
#: What stands before the name of a licence: a statement, or another name that the same statement gives.
_STATEMENT = (r"(?:(?<!not |never |longer )(?:(?:licensed|released|distributed|published|available|provided) under|licensed)"
              r"(?: the terms(?: and conditions)? of)?(?: either)?(?: of)?(?: the| a| an)? |spdx license identifier "
              r"|\G(?:\.0)?(?: license)?(?: with [^ ]+)?(?:/| (?:and/or|and|or)(?: at your option)?(?: the| a| an)? ))")


def _any(wordings: dict[str, str]) -> str:
    """A pattern for any of these wordings, the longest first."""
    return "|".join(map(re.escape, sorted(wordings, key=len, reverse=True)))


#: What a normalised sentence is searched for: the longest known name after a statement, whatever follows it, and known sentences.
_KNOWN = rf"\b(?:{_STATEMENT}|(?={_any(SENTENCES)}))((?:{_any(NAMES)})(?=(?:\.0)?(?:[ /]|$))|{_any(SENTENCES)})"


def normalised(sentence: Column) -> Column:
    """Lower case, American spelling, "version" written out, and only the marks that names and versions need."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(sentence), "licence", "license"), r"spdx-license-identifier", "spdx license identifier")
    words = F.trim(F.regexp_replace(F.regexp_replace(plain, r"[^a-z0-9./-]+", " "), r"(?<![^ ])[./-]+ ?|[./-]+(?![^ ])", ""))
    return F.regexp_replace(words, r"(?<![^ ])v(?:er)? ?(?=[0-9])", "version ")


def find_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, licences, sentences, n_unknown`` for every document.

    ``licences`` lists the SPDX names of the rules that match, without repeats; ``sentences`` the identifiers
    in order; ``n_unknown`` counts sentences about licensing that hold no wording of the table. Null and empty texts
    have none. Repeated rows stay repeated; other columns are ignored.
    """
    text = F.col(text_column)
    sentences = F.when(text.rlike(_CUE), F.split(F.regexp_replace(text, _SPDX, "\n\n$1\n\n"), _ENDS))
    about = F.transform(F.filter(F.coalesce(sentences, F.array().cast("array<string>")), lambda s: s.rlike(_CUE)), normalised)
    known = F.create_map(*(F.lit(x) for pair in (SENTENCES | {k: f"under={v}" for k, v in NAMES.items()}).items() for x in pair))
    wordings = F.transform("_about", lambda s: F.regexp_extract_all(s, F.lit(_KNOWN), 1))
    ids = F.flatten(F.transform(wordings, lambda w: F.when(F.size(w) == 0, F.array(F.lit("?"))).otherwise(F.transform(w, lambda x: F.element_at(known, x)))))
    found = docs.select(F.col(id_column), about.alias("_about")).select(id_column, ids.alias("_ids"))

    rest, licences = F.concat(F.lit(";"), F.array_join(F.filter("_ids", lambda i: i != "?"), ";;"), F.lit(";")), []
    rest = F.regexp_replace(rest, ";;", ";")
    columns = {"_rest0": rest}
    for step, (pattern, licence) in enumerate(RULES):
        columns[f"_rest{step + 1}"] = F.regexp_replace(F.col(f"_rest{step}"), pattern, ";|;")
        licences.append(F.when(F.col(f"_rest{step}").rlike(pattern), licence))
    spoken = F.size("_ids") > 0
    for name, column in columns.items():
        found = found.withColumn(name, F.when(spoken, column))
    return found.select(
        id_column, F.array_distinct(F.array_compact(F.array(*licences))).alias("licences"),
        F.filter("_ids", lambda i: i != "?").alias("sentences"), F.size(F.filter("_ids", lambda i: i == "?")).cast("long").alias("n_unknown"))


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licences that it states."""
    return find_licences(documents(spark, data_dir))
