"""License notices in text, by the Dice coefficient of word bigrams with known notices.

A notice may be wrapped over lines or stand among other words: every run of words
that begins and ends with a bigram of a known notice is compared with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY "
    "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
    "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
    "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
    "following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.")
_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution.")
_BSD_3 = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission.")
_BSD_WARRANTY = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED "
    "TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
    "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
    "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")


def _gnu(name: str, version: str) -> str:
    return (f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free "
            f"Software Foundation, either version {version} of the License, or (at your option) any later version.")


def _gnu_warranty(name: str) -> str:
    return (" This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
            f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have received a copy of the "
            f"GNU {name} along with this program. If not, see <https://www.gnu.org/licenses/>.")


_GNU = [("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
        ("LGPL-3.0", "Lesser General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3")]

# License identifiers and usual wordings of their notices, short and whole.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "This project is licensed under the terms of the MIT license"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD", "Released under the BSD License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC0-1.0", "Released under CC0 1.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MIT", _MIT),
    ("MIT", f"{_MIT} {_WARRANTY}"),
    ("BSD", _BSD_2),
    ("BSD", _BSD_2 + _BSD_WARRANTY),
    ("BSD", _BSD_2 + _BSD_3 + _BSD_WARRANTY),
    *((license, _gnu(name, version)) for license, name, version in _GNU),
    *((license, _gnu(name, version) + _gnu_warranty(name)) for license, name, version in _GNU),
]

LEAST_DICE = 0.8


def split_words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_bigrams(words: Column) -> Column:
    """Pairs of neighbouring words, in order."""
    following = F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1)))
    return F.filter(F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b)), lambda p: p.isNotNull())


def telling_words(pairs: list[str], least_shared: float) -> set[str]:
    """Words of which every text has one that shares at least this part of the distinct ``pairs``; long ones, as these are rare."""
    left, found = set(pairs), set()
    most_left = len(left) * least_shared
    for word in sorted({w for p in left for w in p.split(" ")}, key=lambda w: (-len(w), w)):
        if len(left) < most_left:
            break
        found.add(word)
        left = {p for p in left if word not in p.split(" ")}
    return found


def _best_run(hits: Column, first: Column, known_size: Column) -> Column:
    """The run from the hit ``first`` to the one where the coefficient is highest. A pair that the notice lacks counts each time."""
    def add(state: Column, hit: Column) -> Column:
        repeated = (hit["before"] >= first["place"]).cast("int")
        shared, repeats = state["shared"] + 1 - repeated, state["repeats"] + repeated
        dice = 2 * shared / (hit["place"] - first["place"] + 1 - repeats + known_size)
        better = dice > state["dice"]
        return F.struct(shared.alias("shared"), repeats.alias("repeats"), F.when(better, dice).otherwise(state["dice"]).alias("dice"),
                        F.when(better, hit["place"]).otherwise(state["stop"]).alias("stop"))

    none = F.struct(F.lit(0).alias("shared"), F.lit(0).alias("repeats"), F.lit(0.0).alias("dice"), F.lit(0).alias("stop"))
    return F.aggregate(F.filter(hits, lambda h: h["place"] >= first["place"]), none, add, lambda s: F.struct(
        s["dice"].alias("dice"), first["place"].alias("start"), s["stop"].alias("stop"), first["line"].alias("line")))


def _apart(runs: Column) -> Column:
    """From the first run on, those that overlap none taken before."""
    return F.aggregate(runs, F.slice(runs, 1, 0), lambda taken, run: F.when(
        F.exists(taken, lambda t: (t["start"] <= run["stop"]) & (run["start"] <= t["stop"])), taken).otherwise(F.concat(taken, F.array(run))))


def scan_licenses(rows: DataFrame, text: str = "text", notices: list[tuple[str, str]] | None = None,
                  least_dice: float = LEAST_DICE) -> DataFrame:
    """The rows' columns but the text, with ``line`` (from 0), ``license`` and ``dice`` for every notice in the text.

    ``line`` is where the notice begins. Of overlapping matches the one with the highest coefficient is
    reported, then the longest, then the first by identifier. Repeated rows
    are reported each; NULL and empty texts give nothing. Columns of ``rows`` named as one
    of the new columns are replaced.
    """
    spark = rows.sparkSession
    known = spark.createDataFrame(list(enumerate(notices or NOTICES)), "notice int, given struct<license:string,text:string>")
    known = known.select("notice", "given.license", word_bigrams(split_words(F.col("given.text"))).alias("pairs")).collect()
    share = least_dice / (2 - least_dice)  # the least part of a notice's pairs in a match, and of a match's pairs in the notice
    words = sorted(set().union(*(telling_words(k.pairs, share) for k in known)))
    # A match has at most ``reach`` pairs.
    known = spark.createDataFrame(
        [(k.notice, k.license, len(set(k.pairs)), int(len(k.pairs) / share) + 1, number, pair)
         for k in known for number, pair in enumerate(sorted(set(k.pairs)))],
        "notice int, license string, known_size int, reach int, number int, pair string")
    kept = F.struct(*[F.col(c) for c in rows.columns if c not in (text, "line", "license", "dice")])
    telling = F.lower(text).rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(words)})(?![\p{{L}}\p{{N}}])")
    placed = F.flatten(F.transform(F.split(text, "\n"), lambda content, line: F.transform(
        split_words(content), lambda w: F.struct(line.alias("line"), w.alias("word")))))
    # As the only entry of an array to take apart, the words are worked out once and not in each expression below.
    texts = rows.where(telling).select(kept.alias("kept"), F.monotonically_increasing_id().alias("row"),
                                       F.explode_outer(F.array(placed)).alias("words"))
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.struct(
        a["line"].alias("line"), F.concat(a["word"], F.lit(" "), b["word"]).alias("pair")))
    met = texts.select("kept", "row", F.posexplode_outer(pairs).alias("place", "at")).select(
        "kept", "row", "place", "at.line", "at.pair").join(F.broadcast(known), "pair")
    # A match lies in the stretch where it begins and the next one, so each hit counts in its own stretch and the one before.
    stretch = F.floor(F.col("place") / F.col("reach")).cast("int")
    met = met.withColumn("stretch", F.explode(F.array(stretch, stretch - 1)))
    near = met.groupBy("row", "notice", "license", "known_size", "reach", "stretch").agg(
        F.first("kept").alias("kept"), F.array_sort(F.collect_list(F.struct("place", "line", "number"))).alias("hits"))
    near = near.where(F.size(F.array_distinct(F.transform("hits", lambda h: h["number"]))) >= F.col("known_size") * share)
    before = F.transform("hits", lambda h: F.struct(h["place"].alias("place"), h["line"].alias("line"), F.coalesce(F.array_max(F.transform(
        F.filter("hits", lambda o: (o["number"] == h["number"]) & (o["place"] < h["place"])), lambda o: o["place"])), F.lit(-1)).alias("before")))
    near = near.withColumn("hits", F.explode(F.array(before)))
    firsts = F.filter("hits", lambda h: h["place"] < (F.col("stretch") + 1) * F.col("reach"))
    runs = near.select("kept", "row", "license", F.explode(F.transform(
        firsts, lambda h: _best_run(F.col("hits"), h, F.col("known_size")))).alias("run")).where(F.col("run.dice") >= least_dice)
    # Runs that overlap directly or through others form a cluster.
    earlier = Window.partitionBy("row").orderBy("run.start", "run.stop", "license")
    runs = runs.withColumn("reached", F.max("run.stop").over(earlier.rowsBetween(Window.unboundedPreceding, -1)))
    runs = runs.withColumn("cluster", F.count_if(F.col("run.start") > F.col("reached")).over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = F.struct((-F.col("run.dice")).alias("order"), (F.col("run.start") - F.col("run.stop")).alias("size"), "license", "run.start", "run.stop", "run.line")
    best = runs.groupBy("row", "cluster").agg(F.first("kept").alias("kept"), F.array_sort(F.collect_set(ranked)).alias("runs"))
    best = best.select("kept", F.explode(_apart(F.col("runs"))).alias("run"))
    return best.select("kept.*", "run.line", "run.license", (-F.col("run.order")).alias("dice"))
