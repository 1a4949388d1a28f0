"""Default text templates for the licence scanner."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence text with its label and minimum match score. A minimum score of 1 requires an exact match."""

    label: str
    text: str
    least_score: float = 0.7


# Phrases that identify a licence family.
KEY_PHRASES = (
    Template("cc-by", "cc by", 1.0),
    Template("gpl", "general public license", 1.0),
    Template("reserved", "all rights reserved", 1.0),
)

# Names of common public licences.
LICENCE_NAMES = (
    Template("agpl", "Affero General Public License", 1.0),
    Template("apache-2.0", "Apache License, Version 2.0", 1.0),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0", 1.0),
    Template("bsd", "BSD License", 1.0),
    Template("bsd", "SPDX-License-Identifier: BSD", 1.0),
    Template("cc-by", "Creative Commons Attribution", 1.0),
    Template("cc-by-nc", "CC BY-NC", 1.0),
    Template("cc-by-nd", "CC BY-ND", 1.0),
    Template("cc-by-sa", "CC BY-SA", 1.0),
    Template("cc0", "CC0 1.0", 1.0),
    Template("gfdl", "GNU Free Documentation License", 1.0),
    Template("gpl", "SPDX-License-Identifier: GPL", 1.0),
    Template("lgpl", "Lesser General Public License", 1.0),
    Template("mit", "MIT License", 1.0),
    Template("mit", "SPDX-License-Identifier: MIT", 1.0),
    Template("mpl", "Mozilla Public License", 1.0),
)

# Standard licence notices and grants. These use fuzzy matching because they are often slightly reworded.
LICENCE_NOTICES = (
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = (*KEY_PHRASES, *LICENCE_NAMES, *LICENCE_NOTICES)
