"""Notice templates for common licenses, using each license's recommended wording."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice and the key phrases that a document must contain verbatim to match it."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


def _gnu_templates(label: str, name: str, version: str) -> list[Template]:
    full_notice = (
        f"you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either version {version} of the License"
    )
    short_notice = f"licensed under the {name}, version {version}"
    return [
        Template(label, text, (name, f"version {version}"))
        for text in (full_notice, short_notice)
    ]


def _creative_commons_templates(code: str, name: str, version: str) -> list[Template]:
    label = f"cc-{code.lower()}-{version}"
    titles = f"CC {code} {version}", f"Creative Commons {name} {version}"
    return [Template(label, f"licensed under {title}", (title,)) for title in titles]


def _spdx_templates(identifier: str) -> list[Template]:
    """Build templates for SPDX tags that list the license first or after an OR/AND operator."""
    label = identifier.lower()
    tag = "SPDX-License-Identifier"
    simple_tag = f"{tag}: {identifier}"
    compound_phrases = (f"OR {identifier}", f"AND {identifier}")
    return [
        Template(label, simple_tag, (simple_tag,)),
        *(
            Template(label, f"{tag}: {phrase}", (tag, phrase))
            for phrase in compound_phrases
        ),
    ]


_GNU_LICENSES = (
    ("agpl-3.0", "GNU Affero General Public License", "3"),
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")
# Short identifiers from the SPDX license list.
_SPDX_IDENTIFIERS = (
    *"AGPL-3.0 Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC0-1.0 EPL-2.0 GPL-2.0 GPL-3.0 ISC "
    "LGPL-2.1 LGPL-3.0 MIT MPL-2.0 Unlicense".split(),
    *(
        f"CC-{code}-{version}"
        for code in _CREATIVE_COMMONS
        for version in _CREATIVE_COMMONS_VERSIONS
    ),
)

TEMPLATES = (
    Template("all-rights-reserved", "All rights reserved", ("all rights reserved",)),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "bsd-3-clause",
        "the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
        ("endorse or promote", "prior written permission"),
    ),
    Template(
        "bsl-1.0",
        "Distributed under the Boost Software License, Version 1.0",
        ("Boost Software License",),
    ),
    Template("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    Template(
        "epl-2.0",
        "made available under the terms of the Eclipse Public License 2.0",
        ("Eclipse Public License", "2.0"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee",),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    Template("mit", "under the MIT License", ("MIT License",)),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    *(template for variant in _GNU_LICENSES for template in _gnu_templates(*variant)),
    *(
        template
        for variant in _CREATIVE_COMMONS.items()
        for version in _CREATIVE_COMMONS_VERSIONS
        for template in _creative_commons_templates(*variant, version)
    ),
    *(
        template
        for identifier in _SPDX_IDENTIFIERS
        for template in _spdx_templates(identifier)
    ),
)
