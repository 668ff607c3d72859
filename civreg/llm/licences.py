"""Find licence notices by word-bigram Dice similarity to known templates.

A text is compared line by line, sentence by sentence, paragraph by paragraph
and as a whole, so a notice is found alone, after a copyright line, wrapped over
lines, in the comments above code, or as the entire document.  Words
are letters and digits in lower case.  With ``a`` and ``b`` word pairs, the
Dice coefficient is at most ``2 * min(a, b) / (a + b)``; a template is only
compared when this bound reaches the threshold.  Versions of a licence differ
in few words, so only the best template names a line or paragraph.  A match must also hold one of
any third of its template's pairs, so text without the telling words of a
template is passed over before it is split.  Only ids and scores are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civreg.llm.text import read_table

MIN_DICE = 0.8

_COMMENT = r"[ \t]*(?:#|//|/?\*|--)"
#: The last line of a block of comments, with the line break after it.
COMMENT_END = rf"(?m)^({_COMMENT}.*)\n(?!{_COMMENT})"
#: What parts sentences, also where comment marks stand between them: a stop before a capital, or a blank line.
SENTENCE_END = r"[.:;!?][\s#*/-]+(?=\p{Lu})|\n[ \t\r#*/-]*\n"

#: Licence notices in common use: name, family, and the notice's words.
TEMPLATES = [
    ("Apache-2.0", "permissive", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "permissive",
     'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
     "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "permissive",
     'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
     "with the License."),
    ("MIT", "permissive", "Released under the MIT License."),
    ("MIT", "permissive", "This project is licensed under the MIT License."),
    ("MIT", "permissive",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
     "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
     "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD-3-Clause", "permissive",
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
     "the following conditions are met:"),
    ("GPL-3.0", "copyleft", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "copyleft",
     "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
     "option) any later version."),
    ("GPL-2.0", "copyleft", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "copyleft",
     "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
     "option) any later version."),
    ("LGPL-3.0", "copyleft", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "copyleft",
     "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
     "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
     "option) any later version."),
    ("LGPL-2.1", "copyleft", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "copyleft",
     "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
     "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
     "option) any later version."),
    ("AGPL-3.0", "copyleft", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "copyleft",
     "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
     "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
     "option) any later version."),
    ("MPL-2.0", "copyleft",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
     "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "copyleft", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "permissive",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", "permissive", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "permissive", "Licensed under the BSD 3-Clause License."),
    ("CC0-1.0", "public-domain", "Licensed under CC0 1.0."),
    ("CC0-1.0", "public-domain",
     "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this "
     "work."),
    ("CC-BY-4.0", "attribution", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "attribution", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "copyleft", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "non-commercial", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "non-commercial",
     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("all-rights-reserved", "proprietary", "All rights reserved."),
]


def _pairs(words: Column) -> Column:
    """The distinct pairs of successive words; a single word has none."""
    return F.array_distinct(F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
        F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b)))


def _template_pairs(notice: str) -> list[str]:
    words = "".join(c if c.isalnum() else " " for c in notice.lower()).split()
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def licence_notices(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_dice: float = MIN_DICE
) -> DataFrame:
    """``(id, notices)``: the licences found in each row, best match first.

    ``notices`` is an array of structs ``dice, licence, family``, one per
    licence with its best score; ties go by name.  Null texts, and texts with
    no notice, have an empty array.  Every row of ``docs`` comes back once.
    """
    templates = [(n, f, _template_pairs(t)) for n, f, t in TEMPLATES]
    bound = min_dice / (2 - min_dice)
    most = max(len(p) for _, _, p in templates) / bound
    # A match misses at most the share 1 - bound of a template's pairs, so it holds one of any few more than that.
    needed = {word for _, _, pairs in templates for word in sorted(
        (max(pair.split(), key=len) for pair in pairs), key=len)[-int((1 - bound) * len(pairs) + 1e-9) - 1:]}
    telling = r"(?i)(?<![\p{L}\p{N}])(?:" + "|".join(sorted(needed)) + r")(?![\p{L}\p{N}])"
    text = F.col(text_col)
    sentences = F.split(F.regexp_replace(text, COMMENT_END, "$1\n\n"), SENTENCE_END)
    parts = F.array_distinct(F.concat(F.split(text, r"\n"), sentences, F.split(text, r"\n[ \t\r]*\n"), F.array(text)))
    compared = (
        docs.where(text.rlike(telling)).select(F.col(id_col).alias("id"), F.explode(parts).alias("part"))
        .where(F.col("part").rlike(telling))
        .select("id", F.filter(F.split(F.lower("part"), r"[^\p{L}\p{N}]+"), lambda w: w != "").alias("words"))
        .where(F.size("words") > 1)
        .select("id", _pairs(F.col("words")).alias("pairs"))
        .where(F.size("pairs") <= most)
    )
    scores = F.array(*[
        F.when(
            F.size("pairs").between(bound * len(known), len(known) / bound),
            F.struct((2.0 * F.size(F.array_intersect("pairs", F.array(*map(F.lit, known))))
                      / (F.size("pairs") + len(known))).alias("dice"),
                     F.lit(name).alias("licence"), F.lit(family).alias("family")))
        for name, family, known in templates])
    found = (
        compared.select("id", scores.alias("scores"))
        .select("id", F.explode(F.filter("scores", lambda s: s["dice"] == F.array_max("scores")["dice"])).alias("s"))
        .where(F.col("s.dice") >= min_dice)
        .groupBy("id", "s.licence", "s.family").agg(F.max("s.dice").alias("dice"))
        .groupBy("id").agg(F.array_sort(F.collect_list(F.struct(
            (-F.col("dice")).alias("order"), "licence", "family", "dice"))).alias("notices"))
    )
    notices = F.transform("notices", lambda n: F.struct(n["dice"], n["licence"], n["family"]))
    return docs.select(F.col(id_col)).join(found.withColumnRenamed("id", id_col), id_col, "left").select(
        id_col, F.coalesce(notices, F.array().cast("array<struct<dice: double, licence: string, family: string>>"))
        .alias("notices"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document."""
    return licence_notices(read_table(spark, folder, "documents")).select(
        "doc_id", F.size("notices").alias("n_licences"), F.get("notices", F.lit(0))["licence"].alias("licence"),
        F.get("notices", F.lit(0))["family"].alias("family"), F.get("notices", F.lit(0))["dice"].alias("dice"),
        F.transform("notices", lambda n: n["licence"]).alias("licences"))
