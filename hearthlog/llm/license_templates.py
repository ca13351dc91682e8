"""Name and standard notice templates used to detect common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A text pattern that identifies a license.

    Attributes:
        label: The license identifier.
        wording: The text to match. Required key phrases are in square brackets; the rest may match partially. Text
            without brackets is treated as a single key phrase.
        relevance: Confidence, from 0 to 1, that the license applies given a full match.
    """

    label: str
    wording: str
    relevance: float = 1.0


# Names of the four most common license families. A mention alone does not mean that the license applies.
COMMON_NAMES = (
    Template("gpl", "GNU General Public License", 0.6),
    Template("apache", "Apache License", 0.6),
    Template("cc-by", "CC BY", 0.5),
    Template("mit", "MIT License", 0.6),
)

# Additional license names, short statements and SPDX tags.
STATEMENTS = (
    Template("agpl", "GNU Affero General Public License", 0.6),
    Template("lgpl", "GNU Lesser General Public License", 0.6),
    Template("gfdl", "GNU Free Documentation License", 0.6),
    Template("mpl", "Mozilla Public License", 0.6),
    Template("epl", "Eclipse Public License", 0.6),
    Template("bsl", "Boost Software License", 0.6),
    Template("cc-by", "Creative Commons Attribution", 0.6),
    Template("cc-by-sa", "CC BY-SA", 0.7),
    Template("cc-by-nd", "CC BY-ND", 0.7),
    Template("cc-by-nc", "CC BY-NC", 0.7),
    Template("cc-by-nc-sa", "CC BY-NC-SA", 0.7),
    Template("cc-by-nc-nd", "CC BY-NC-ND", 0.7),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", 0.7),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", 0.7),
    Template("cc0", "CC0 1.0", 0.7),
    Template("all-rights-reserved", "All rights reserved", 0.5),
    Template("gpl-2.0", "GNU General Public License, version 2", 0.8),
    Template("gpl-3.0", "GNU General Public License, version 3", 0.8),
    Template("apache-2.0", "Apache License, Version 2.0", 0.8),
    Template("mit", "under the MIT License", 0.8),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("isc", "SPDX-License-Identifier: ISC"),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Template("gpl-2.0", "SPDX-License-Identifier: GPL-2.0"),
    Template("gpl-3.0", "SPDX-License-Identifier: GPL-3.0"),
    Template("lgpl", "SPDX-License-Identifier: LGPL"),
    Template("agpl", "SPDX-License-Identifier: AGPL"),
    Template("mpl", "SPDX-License-Identifier: MPL"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
)

# Standard notices that the licenses ask authors to include.
NOTICES = (
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software [without restriction], including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] provided"
        " that the following conditions are met: Redistributions of source code must retain the above copyright notice,"
        " this list of conditions and the following disclaimer",
    ),
    Template(
        "apache-2.0",
        'Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at",
    ),
    *(
        Template(
            label,
            "This program is [free software]: you can redistribute it and/or modify it under the terms of the"
            f" [GNU {name} Public License] as published by the Free Software Foundation",
        )
        for label, name in (
            ("gpl", "General"),
            ("lgpl", "Lesser General"),
            ("agpl", "Affero General"),
        )
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered] software released [into the public domain]. Anyone is free to copy, modify,"
        " publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = COMMON_NAMES + STATEMENTS + NOTICES
