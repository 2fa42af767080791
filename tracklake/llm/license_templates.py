"""Default license names and standard notices for the license scan."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text that identifies the license ``label``.

    Notices are fuzzy-matched, but all of their ``key_phrases`` must appear verbatim. A template
    without key phrases is a license name and requires an exact match.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# GNU licenses: label, name and published versions.
_GNU = (
    ("gpl", "GNU General Public License", ("2", "3")),
    ("lgpl", "GNU Lesser General Public License", ("2.1", "3")),
    ("agpl", "GNU Affero General Public License", ("3",)),
)

# Creative Commons licenses: abbreviated and full terms.
_CREATIVE_COMMONS = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)


def _gnu_notices(family: str, name: str, version: str) -> tuple[Template, Template]:
    label = f"{family}-{float(version)}"
    header = (
        f"you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either version {version} of the License"
    )
    return (
        Template(
            label,
            f"under the {name}, version {version}",
            (f"{name}, version {version}",),
        ),
        Template(label, header, (name, f"version {version}")),
    )


def _creative_commons_notices(
    terms: str, full_terms: str, version: str
) -> list[Template]:
    names = f"CC {terms} {version}", f"Creative Commons {full_terms} {version}"
    return [Template(f"cc-{terms}-{version}", name, (name,)) for name in names]


# Identifying sentences from the license texts and their recommended headers.
NOTICES = (
    Template(
        "apache-2.0", "under the Apache License, Version 2.0", ("Apache License", "2.0")
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("free of charge", "associated documentation files"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "epl-2.0",
        "made available under the terms of the Eclipse Public License 2.0",
        ("Eclipse Public License", "2.0"),
    ),
    Template(
        "bsl-1.0",
        "Distributed under the Boost Software License, Version 1.0",
        ("Boost Software License",),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("cc0-1.0", "CC0 1.0", ("CC0 1.0",)),
    Template("all-rights-reserved", "All rights reserved", ("All rights reserved",)),
    *(
        notice
        for family, name, versions in _GNU
        for version in versions
        for notice in _gnu_notices(family, name, version)
    ),
    *(
        notice
        for terms, full_terms in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
        for notice in _creative_commons_notices(terms, full_terms, version)
    ),
)
