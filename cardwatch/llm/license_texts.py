"""Reference texts for licence families, and synthetic training examples generated from them."""

import random
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

NONE = "none"
UNKNOWN = "unknown"
# Placeholder for out-of-vocabulary words in training examples.
UNSEEN = "unseen"


@dataclass(frozen=True)
class LicenseFamily:
    """A licence family's common names, SPDX identifiers and characteristic clauses."""

    names: tuple[str, ...]
    identifiers: tuple[str, ...] = ()
    clauses: tuple[str, ...] = ()

    def statements(self) -> list[str]:
        """Return the SPDX tags and clauses, each of which is a standalone notice."""
        return [
            *(f"SPDX-License-Identifier: {tag}" for tag in self.identifiers),
            *self.clauses,
        ]

    def templates(self) -> list[str]:
        """Return the reference texts; a paragraph must match one to confirm this family."""
        return [*self.names, *self.statements()]


def _build_gnu_family(abbr: str, title: str, *versions: str) -> LicenseFamily:
    names = [f"GNU {title}", f"GNU {abbr}", f"{abbr} license"]
    for version in versions:
        number = version.removesuffix(".0")
        names += [
            f"GNU {title}, version {number}",
            f"{abbr}v{number}",
            f"{abbr} {version}",
        ]
    tags = (
        f"{abbr}-{version}-{scope}"
        for version in versions
        for scope in ("only", "or-later")
    )
    clauses = (
        f"under the terms of the GNU {title} as published by the Free Software Foundation",
        f"See the GNU {title} for more details.",
        f"You should have received a copy of the GNU {title} along with this program.",
    )
    return LicenseFamily(tuple(names), tuple(tags), clauses)


def _build_creative_commons_family(*terms: str) -> LicenseFamily:
    titles = {"NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
    code = "-".join(["BY", *terms])
    title = "-".join(
        ["Creative Commons Attribution", *(titles[term] for term in terms)]
    )
    names = [f"CC {code} license", f"{title} License"]
    for version, edition in (("3.0", "Unported"), ("4.0", "International")):
        names += [f"CC {code} {version}", f"{title} {version} {edition} License"]
    url = f"https://creativecommons.org/licenses/{code.lower()}/4.0/"
    return LicenseFamily(tuple(names), (f"CC-{code}-4.0",), (url,))


# Public names and well-known clauses of common licences.
FAMILIES: Mapping[str, LicenseFamily] = {
    "AGPL": _build_gnu_family("AGPL", "Affero General Public License", "3.0"),
    "Apache": LicenseFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache 2.0",
            "Apache Software License",
        ),
        ("Apache-2.0",),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
            "Unless required by applicable law or agreed to in writing, software distributed under "
            'the License is distributed on an "AS IS" BASIS',
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD License",
            "BSD 2-Clause License",
            "BSD 3-Clause License",
            "BSD-style license",
        ),
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice",
        ),
    ),
    "CC-BY": _build_creative_commons_family(),
    "CC-BY-NC": _build_creative_commons_family("NC"),
    "CC-BY-NC-ND": _build_creative_commons_family("NC", "ND"),
    "CC-BY-NC-SA": _build_creative_commons_family("NC", "SA"),
    "CC-BY-ND": _build_creative_commons_family("ND"),
    "CC-BY-SA": _build_creative_commons_family("SA"),
    "EPL": LicenseFamily(
        ("Eclipse Public License", "Eclipse Public License v1.0", "EPL 2.0"),
        ("EPL-1.0", "EPL-2.0"),
    ),
    "GPL": _build_gnu_family("GPL", "General Public License", "2.0", "3.0"),
    "ISC": LicenseFamily(
        ("ISC License",),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
        ),
    ),
    "LGPL": _build_gnu_family("LGPL", "Lesser General Public License", "2.1", "3.0"),
    "MIT": LicenseFamily(
        ("MIT License", "Expat License", "MIT-style license"),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.",
            "Licensed under MIT.",
            "License: MIT",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL 2.0"),
        ("MPL-1.1", "MPL-2.0"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one",
        ),
    ),
    "proprietary": LicenseFamily(
        ("proprietary license", "commercial license"),
        (),
        (
            "All rights reserved.",
            "Unauthorized copying of this file is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
            "Proprietary and confidential.",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0", "CC0 license", "Creative Commons Zero", "Unlicense"),
        ("CC0-1.0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
            "This work is in the public domain.",
        ),
    ),
}

# Common notice phrasings, with a placeholder for the licence name.
_NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the {}; see the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "This file is subject to the terms of the {}.",
    "License: {}",
)

# Generic licence wording that does not identify a known family.
_UNKNOWN_FAMILY = LicenseFamily(
    tuple(
        f"{UNSEEN} {kind}{version}"
        for kind in ("License", "Public License", "Software License", "Open License")
        for version in ("", " 1.0", ", Version 2.0", ", version 3", " 4.0")
    ),
    (UNSEEN, f"{UNSEEN}-1.0", f"{UNSEEN}-2.0"),
    (
        "See the LICENSE file for the terms and conditions of use.",
        "Use is subject to the terms of the license agreement.",
        "You may not use this file except in compliance with the License.",
    ),
)

# Hard negatives: ordinary sentences that share vocabulary with licences.
_BACKGROUND_SENTENCES = (
    "They studied at MIT and went on to work in public health.",
    "The general public may obtain a copy of the report free of charge.",
    "A driving license can be suspended under the new law.",
    "Version 2.0 of the Apache web server was released last week.",
    "All seats are reserved, and the rights of all passengers are protected.",
    "The Mozilla project distributed a new version of its software.",
    "The creative work of the commons is subject to written permission.",
    "The eclipse was visible to the public under clear conditions.",
    "A licensed electrician should do this work.",
    "The source code of the program is in this file.",
)

_EXAMPLES_PER_CLASS = 200
# Licence texts are often hard-wrapped, leaving only about this many words of a sentence per line.
_WORDS_PER_LINE = 9


def generate_training_examples(
    families: Mapping[str, LicenseFamily], seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield (paragraph, label) pairs: notices augmented with noise words, and negative examples."""
    rng = random.Random(seed)
    classes = {**families, UNKNOWN: _UNKNOWN_FAMILY}
    templates = [
        *_NOTICE_TEMPLATES,
        *(text for family in classes.values() for text in family.templates()),
    ]
    vocab = sorted(
        {word for text in templates for word in text.split() if word.isalpha()}
    )
    vocab += map(str, range(10))

    def generate_noise(max_words: int) -> str:
        return f" {UNSEEN} ".join(
            ["", *rng.choices(vocab, k=rng.randint(0, max_words)), ""]
        )

    for label, family in classes.items():
        named_notices = [
            fmt.format(name) for fmt in _NOTICE_TEMPLATES for name in family.names
        ]
        repeats = max(1, len(named_notices) // max(2 * len(family.statements()), 1))
        notices = named_notices + repeats * family.statements()
        yield from ((notice, label) for notice in notices)
        for notice in rng.choices(
            notices, k=max(_EXAMPLES_PER_CLASS - len(notices), 0)
        ):
            yield notice + generate_noise(4), label
        for clause_words in map(str.split, family.clauses):
            for start in range(len(clause_words) - _WORDS_PER_LINE + 1):
                line = " ".join(clause_words[start : start + _WORDS_PER_LINE])
                is_unique = sum(line in template for template in templates) == 1
                yield from 3 * [(line, label if is_unique else UNKNOWN)]
    for sentence in _BACKGROUND_SENTENCES:
        yield from (
            (sentence + generate_noise(max_words), NONE) for max_words in range(10)
        )
    yield from ((generate_noise(12), NONE) for _ in range(5 * _EXAMPLES_PER_CLASS))
