"""Text templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    label: str
    text: str


# License names, matched wherever their words appear consecutively.
LICENSE_NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Sentences from the standard notices of common software licenses.
SOFTWARE_NOTICES = (
    Template("mit", "under the MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    Template("apache", "Licensed under the Apache License, Version 2.0"),
    Template("gpl", "licensed under the GNU General Public License"),
    Template(
        "gpl",
        "terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "lgpl",
        "terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template(
        "agpl",
        "terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    Template("agpl", "GNU Affero General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("cc0", "CC0 1.0 Universal"),
    Template("proprietary", "All rights reserved"),
)

# Short and long names of the six Creative Commons licenses, expanded for each widely used version.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_NOTICES = tuple(
    Template(f"cc-{short}", f"{name} {version}")
    for short, long in _CREATIVE_COMMONS.items()
    for name in (f"CC {short}", f"Creative Commons {long}")
    for version in ("3.0", "4.0")
)

NOTICES = SOFTWARE_NOTICES + CREATIVE_COMMONS_NOTICES
