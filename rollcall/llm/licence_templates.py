"""Text templates for common public licence notices and references."""

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies the licence ``label``, with required key phrases in square brackets."""

    label: str
    wording: str


# Short phrases that must match word for word.
BASE_TEMPLATES = (
    Template("mit", "[under the MIT license]"),
    Template("apache-2", "[Apache License, Version 2]"),
    Template("cc-by-nc", "[CC BY-NC]"),
)

# Standard notices, opening sentences and SPDX tags of common licences.
NOTICE_TEMPLATES = (
    Template("agpl-3", "under the terms of the [GNU Affero General Public License]"),
    Template("agpl-3", "[SPDX-License-Identifier: AGPL-3.0]"),
    Template("all-rights-reserved", "[All rights reserved]"),
    Template(
        "apache-2",
        "obtain a copy of the License at http://www.[apache.org/licenses/LICENSE-2.0]",
    ),
    Template("apache-2", "under the [Apache 2.0 license]"),
    Template("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    Template("boost-1", "Distributed under the [Boost Software License], Version 1.0"),
    Template(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Template("bsd", "[SPDX-License-Identifier: BSD]"),
    Template("cc-by", "[Creative Commons Attribution 4.0] International"),
    Template("cc-by", "[CC BY 4.0]"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Template("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("epl", "under the terms of the [Eclipse Public License]"),
    Template("gpl-2", "under the [GNU General Public License], [version 2]"),
    Template(
        "gpl-2",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation; "
        "either [version 2] of the License",
    ),
    Template("gpl-2", "[SPDX-License-Identifier: GPL-2.0]"),
    Template("gpl-3", "under the [GNU General Public License], [version 3]"),
    Template(
        "gpl-3",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation, "
        "either [version 3] of the License",
    ),
    Template("gpl-3", "[SPDX-License-Identifier: GPL-3.0]"),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Template("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    Template("lgpl", "[SPDX-License-Identifier: LGPL]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software [without restriction]',
    ),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template("mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    Template("mpl-2", "[SPDX-License-Identifier: MPL-2.0]"),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

TEMPLATES = BASE_TEMPLATES + NOTICE_TEMPLATES
