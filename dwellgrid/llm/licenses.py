"""Licence recognition by sentences: known sentences become identifiers, ordered rules match their sequences.

Only Spark's own functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Identifier of each known sentence, as licences and licence notices word it.
SENTENCES = {
    "mit-named": ["Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the MIT License",
                  "This software is released under the MIT License", "SPDX-License-Identifier: MIT"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"],
    "as-is": ["THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT"],
    "no-liability": ["IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE"],
    "apache-named": ["Licensed under the Apache License, Version 2.0", "Licensed under the Apache License, Version 2.0 (the \"License\")",
                     "This project is licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "apache-comply": ["you may not use this file except in compliance with the License"],
    "apache-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "apache-as-is": ["Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"],
    "apache-see": ["See the License for the specific language governing permissions and limitations under the License"],
    "gpl2-named": ["This work is licensed under the GNU General Public License, version 2", "SPDX-License-Identifier: GPL-2.0-only"],
    "gpl3-named": ["This work is licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0-only"],
    "gpl2-later-named": ["SPDX-License-Identifier: GPL-2.0-or-later"],
    "gpl3-later-named": ["SPDX-License-Identifier: GPL-3.0-or-later"],
    "gpl2-free": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
                  "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version"],
    "gpl-free": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
                 "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version"],
    "lgpl21-free": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"],
    "lgpl3-free": ["This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
                   "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "agpl-free": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "gpl-hope": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY", "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY"],
    "gpl-implied": ["without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"],
    "bsd-endorse": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"],
    "bsd-as-is": ["THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED"],
    "mpl-terms": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "mpl-copy": ["If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/", "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/"],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
                  "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "isc-as-is": ["THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS"],
    "zlib-grant": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"],
    "zlib-origin": ["The origin of this software must not be misrepresented; you must not claim that you wrote the original software"],
    "zlib-altered": ["Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software"],
    "zlib-notice": ["This notice may not be removed or altered from any source distribution"],
    "boost-named": ["Distributed under the Boost Software License, Version 1.0"],
    "boost-grant": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "reserved": ["All rights reserved"],
}

#: Identifiers of the SPDX list that its licence lines may name, besides those above.
SPDX_IDS = [
    "0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "EPL-2.0",
    "ISC", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MPL-2.0", "Unlicense", "Zlib",
]

#: Parts of sentences that name whoever grants the licence, and the words that stand for any such name.
HOLDERS = [
    (r"neither the names? of [^;:]{1,200}? nor the names? of (its|any|other) contributors", "neither the name of the copyright holder nor the names of its contributors"),
    (r"this software is provided by [^;:]{1,200}?as is\b", "this software is provided by the copyright holders and contributors as is"),
]

#: Named only for texts that grant no licence, as notices of open ones often reserve all other rights.
RESERVED = "proprietary"

#: Licences as sequences of sentence identifiers. Rules apply in this order, and a matched sentence counts once.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "as-is", "no-liability"]),
    ("X11-style", ["mit-grant", "mit-notice", "as-is"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "bsd-as-is"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-named", "apache-comply", "apache-copy", "apache-as-is", "apache-see"]),
    ("LGPL-2.1-or-later", ["lgpl21-free", "gpl-hope", "gpl-implied"]),
    ("LGPL-2.1-or-later", ["lgpl21-free"]),
    ("LGPL-3.0-or-later", ["lgpl3-free", "gpl-hope", "gpl-implied"]),
    ("LGPL-3.0-or-later", ["lgpl3-free"]),
    ("AGPL-3.0-or-later", ["agpl-free", "gpl-hope", "gpl-implied"]),
    ("AGPL-3.0-or-later", ["agpl-free"]),
    ("MPL-2.0", ["mpl-terms", "mpl-copy"]),
    ("MPL-2.0", ["mpl-terms"]),
    ("ISC", ["isc-grant", "isc-as-is"]),
    ("ISC", ["isc-grant"]),
    ("Zlib", ["zlib-grant", "zlib-origin", "zlib-altered", "zlib-notice"]),
    ("BSL-1.0", ["boost-named"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Unlicense", ["unlicense"]),
    ("GPL-2.0-or-later", ["gpl2-free", "gpl-hope", "gpl-implied"]),
    ("GPL-2.0-or-later", ["gpl2-free"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-hope", "gpl-implied"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("MIT", ["mit-named"]),
    ("Apache-2.0", ["apache-named"]),
    ("GPL-2.0-or-later", ["gpl2-later-named"]),
    ("GPL-3.0-or-later", ["gpl3-later-named"]),
    ("GPL-2.0", ["gpl2-named"]),
    ("GPL-3.0", ["gpl3-named"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    (RESERVED, ["reserved"]),
]

#: Every known sentence holds one of these words; texts without any are not split.
_HINTS = "(?i)licen[sc]e|warrant|permi|redistribut|liable|copyright|rights reserved|CC BY|public domain"


#: Line breaks around an SPDX line, which is a statement of its own.
_SPDX_LINE = r"\n(?=[^\p{L}\p{N}\n]{0,20}spdx-license-identifier:)|(?<=spdx-license-identifier:[^\n]{0,99})\n"


#: Where one SPDX line names another licence.
_SPDX_NEXT = r"[ )(]+(?:and|or|with) (?<=spdx-license-identifier:[^\n]{0,300})"

#: A line without letters or digits, unless a web address follows: notices set these apart.
_EMPTY_LINE = r"\n[^\p{L}\p{N}]*\n(?![^\p{L}\p{N}]*https?://)"


def clauses_of(text: Column) -> Column:
    """Clauses in lower case with runs of other characters than letters, digits, "." and "+" as one space.

    A clause ends at ";", ":" or a full stop before white space, at an empty line
    and around an SPDX line, of which each licence is a clause. Comment signs and
    other line breaks thus don't count, nor who grants the licence.
    """
    lower = F.regexp_replace(F.lower(text), _SPDX_NEXT, "\nspdx-license-identifier: ")
    for named, anyone in HOLDERS:
        lower = F.regexp_replace(lower, named.replace(" ", r"[^\p{L}\p{N}]+"), anyone)
    ended = F.regexp_replace(lower, _EMPTY_LINE + r"|[.!?;:]+(?=\s|$)|(?<=[.!?])\n|" + _SPDX_LINE, "\u0001")
    clauses = F.transform(F.split(ended, "\u0001"), lambda s: F.trim(F.regexp_replace(s, r"[^\p{L}\p{N}.+]+", " ")))
    return F.filter(clauses, lambda s: s != "")


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``sentences``, ``licenses`` and ``unmatched``.

    ``sentences`` are the identifiers of known licence sentences in their order,
    ``licenses`` the rules they satisfy, and ``unmatched`` what no rule used,
    such as the remains of a shortened licence. Null, empty and other texts
    without licence sentences give empty arrays; repeated rows stay.
    """
    spark = docs.sparkSession
    known = [(sentence, name) for name, sentences in SENTENCES.items() for sentence in sentences]
    known += [(f"SPDX-License-Identifier: {name}", f"spdx-{name}") for name in SPDX_IDS]
    # The table's sentences are normalised as texts are; it has a fixed size.
    rows = spark.createDataFrame(known, "sentence string, name string")
    split = {tuple(r.clauses): r.name for r in rows.select(clauses_of(F.col("sentence")).alias("clauses"), "name").collect()}
    numbers = {clause: f"({n})" for n, clause in enumerate(dict.fromkeys(c for clauses in split for c in clauses))}
    codes = F.create_map(*(F.lit(x) for pair in numbers.items() for x in pair))
    # A sentence counts only if all its clauses follow each other; longer ones go first.
    whole = F.array(*(
        F.struct(F.lit("".join(numbers[c] for c in clauses)).alias("clauses"), F.lit(f"<{split[clauses]}>").alias("name"))
        for clauses in sorted(split, key=len, reverse=True)
    ))

    found = docs.select(doc_id, F.when(F.col(text).rlike(_HINTS), clauses_of(F.col(text))).alias("all"))
    found = found.withColumn("coded", F.concat_ws("", F.transform("all", lambda s: F.when(s.isin(list(numbers)), F.element_at(codes, s)).otherwise("|"))))
    named = F.aggregate(whole, F.col("coded"), lambda done, s: F.replace(done, s["clauses"], s["name"]))
    named = F.when(F.contains("coded", F.lit("(")), named).otherwise("")
    found = found.select(doc_id, F.regexp_extract_all(named, F.lit("<([^>]+)>")).alias("sentences"))
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{s}>" for s in ids)).alias("ids")) for name, ids in RULES + [(name, [f"spdx-{name}"]) for name in SPDX_IDS]))
    line = F.concat_ws("", F.transform("sentences", lambda s: F.concat(F.lit("<"), s, F.lit(">"))))
    matched = F.aggregate(
        rules,
        F.struct(line.alias("rest"), F.array().cast("array<string>").alias("licenses")),
        lambda done, rule: F.when(
            F.contains(done["rest"], rule["ids"]),
            F.struct(
                F.replace(done["rest"], rule["ids"], F.lit("|")).alias("rest"),
                F.array_append(done["licenses"], rule["name"]).alias("licenses"),
            ),
        ).otherwise(done),
    )
    granted = F.array_remove(F.array_distinct("matched.licenses"), RESERVED)
    return found.withColumn("matched", matched).select(
        doc_id,
        "sentences",
        F.when(F.size(granted) > 0, granted).otherwise(F.array_distinct("matched.licenses")).alias("licenses"),
        F.regexp_extract_all("matched.rest", F.lit("<([^>]+)>")).alias("unmatched"),
    )
