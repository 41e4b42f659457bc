"""Licence scan by canonical digests.

A text is brought into a canonical form: lower case, without copyright lines and the holder's name
in the usual clauses, with equivalent spellings and notices made one and with punctuation and white space reduced to single blanks. Its digest
is then looked up, by an equality join, among those of known licence texts. Whole documents
and each of their lines are looked up, so a notice inside a longer document is found as well. The folder ``licences`` holds whole licence texts, one file
for each SPDX identifier; they are looked up in all the forms in which they are usually found.

Null and empty texts, and those that hold nothing but copyright lines, match nothing.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that mean the same in a licence.
EQUIVALENT = {"licence": "license", "licenced": "licensed", "sub license": "sublicense", "non infringement": "noninfringement",
              "whilst": "while", "colour": "color", "favour": "favor", "organisation": "organization",
              "merchantibility": "merchantability", "copyright holder": "copyright owner", "https": "http"}

#: Clauses that name the holder, in words between single blanks.
HOLDER = r"( neither the names? of| software is provided by| in no event shall) .{1,200}? (nor the names? of |as is |be liable )"

#: What licences are called in notices, by SPDX identifier.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0", "Apache License v2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "EPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal"],
}
GNU = {"GPL": ("General", ["2", "3"]), "LGPL": ("Lesser General", ["2.1", "3"]), "AGPL": ("Affero General", ["3"])}
COMMONS = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
COMMONS_TERMS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
def notices() -> list[tuple[str, str]]:
    """(licence, notice): short sentences that say that a licence applies, under each of its names."""
    names = {licence: list(found) for licence, found in NAMES.items()}
    for short, (kind, versions) in GNU.items():
        for v in versions:
            titles = [f"GNU {kind} Public License", f"GNU {short}", short]
            names[f"{short}-{v if '.' in v else v + '.0'}-only"] = [
                f"{title}{before}{v}{zero}" for title in titles for before in (" version ", " v", " ")
                for zero in ([""] if "." in v else ["", ".0"])] + [f"{short}v{v}"]
    for terms in COMMONS_TERMS:
        title = "-".join(COMMONS[t] for t in terms.split("-"))
        for v in ("3.0", "4.0"):
            names[f"CC-{terms}-{v}"] = [f"{name} {v}{end}" for name in (f"CC {terms}", f"Creative Commons {title}", f"Creative Commons {terms}")
                                        for end in ("", " License", " International", " International License")]
    return [(licence, f"{start} {name}{end}") for licence, found in names.items() for name in found
            for start in ("Licensed under", "SPDX-License-Identifier:", "License:") for end in ("", " License")]


#: What notices say before a licence's name, in words between single blanks.
NOTICE = (r"^ (this (\p{L}+ ){1,3}is )?(made )?(licensed|released|distributed|published|available|provided) under "
          r"(the terms of )?(the |an? )?")

#: Notices and short licence texts by SPDX identifier.
KNOWN = [
    *notices(),
    ("MIT", """MIT License
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
]

#: Titles that stand above texts which do not begin with one themselves; none is usual as well.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License", "BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "Modified BSD License", "BSD License"],
}
#: Addresses that the GNU licences have given over the years.
GNU_ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
                 "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA"]


def usual_forms(licence: str, text: str) -> set[str]:
    """``text`` with and without a title, list numbers and what follows its terms, and with each GNU address."""
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    forms = {text, terms, terms + end}
    address = r"(51 Franklin|59 Temple|675 Mass)[^.]*?USA"
    forms |= {re.sub(address, other, form) for form in forms for other in GNU_ADDRESSES}
    site = re.sub(r"write to the Free\s+Software\s+Foundation,\s+Inc\.,\s+" + address, "see <https://www.gnu.org/licenses/>", text)
    site = re.sub(address, "<https://fsf.org/>", site)
    forms |= {site, site.replace("Ty Coon", "Moe Ghoul")}
    forms |= {re.sub("(licenses|philosophy)/why-not-lgpl", f"{folder}/why-not-lgpl", form)
              for form in forms for folder in ("licenses", "philosophy")}
    if licence in TITLES:
        forms |= {re.sub(r"(?m)^\s*[0-9]\. ", "* ", form) for form in forms}
        forms |= {f"{title}\n{form}" for form in forms for title in TITLES[licence]}
    return forms


def known_texts() -> list[tuple[str, str]]:
    """(licence, text) of all notices and licences, in all their usual forms."""
    whole = [(name, text.removeprefix("MIT License\n")) for name, text in KNOWN if "\n" in text]
    for file in resources.files("eventlens.llm").joinpath("licences").iterdir():
        whole.append((file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")))
    return KNOWN + [(name, form) for name, text in whole for form in sorted(usual_forms(name, text))]


def canonical(text: Column) -> Column:
    """``text`` in the form whose digest is compared."""
    # a copyright line names a year or a holder; the notice sentences of a licence do not start so
    out = F.regexp_replace(F.lower(text), r"(?m)^[ \t]*((copyright|\(c\)|©)[ \t]*((\(c\)|©|[0-9]|by\b|<|\[|\{).*)?|all rights reserved\.?[ \t]*)$", "")
    out = F.concat(F.lit(" "), F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for other, usual in EQUIVALENT.items():
        out = F.replace(out, F.lit(f" {other} "), F.lit(f" {usual} "))
    out = F.regexp_replace(out, NOTICE, " licensed under ")
    # every licence with such clauses speaks of liability, so other texts are spared the search
    return F.trim(F.when(F.contains(F.lower(text), F.lit("liable")), F.regexp_replace(out, HOLDER, "$1 $2")).otherwise(out))


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, licences, whole_text) of each document that is or holds a known licence text.

    ``docs`` has doc_id and text, ``known`` licence and text; ``whole_text`` tells whether the
    document as a whole is a licence."""
    digests = (known.select("licence", F.sha2(canonical(F.col("text")), 256).alias("digest"))
               .where(F.length(canonical(F.col("text"))) > 0).distinct())
    units = F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("unit"))),
                     F.transform(F.split("text", "\n"), lambda line: F.struct(F.lit(False).alias("whole"), line.alias("unit"))))
    found = (docs.select("doc_id", F.explode(units).alias("u"))
             .select("doc_id", "u.whole", F.sha2(canonical(F.col("u.unit")), 256).alias("digest"))
             .join(digests, "digest"))
    return found.groupBy("doc_id").agg(F.array_sort(F.collect_set("licence")).alias("licences"),
                                       F.max("whole").alias("whole_text"))
