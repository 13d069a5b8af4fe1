"""Templates for detecting common licenses: license names and distinctive excerpts from their published texts."""

from typing import NamedTuple


class Template(NamedTuple):
    """A notice text and the license it declares, identified by SPDX id where one exists."""

    license: str
    text: str


TEMPLATES = (
    Template("AGPL-3.0", "GNU Affero General Public License, version 3"),
    Template(
        "AGPL-3.0",
        "GNU Affero General Public License as published by the Free Software Foundation, either version 3",
    ),
    Template("Apache-2.0", "Apache License, Version 2.0"),
    Template("Apache-2.0", "Apache License 2.0"),
    Template("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Template(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    Template("BSD-2-Clause", "BSD 2-Clause"),
    Template("BSD-3-Clause", "BSD 3-Clause"),
    Template("CC-BY-4.0", "CC BY 4.0"),
    Template("CC-BY-4.0", "Creative Commons Attribution 4.0"),
    Template("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    Template("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    Template("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
    Template("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    Template("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    Template("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    Template("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    Template("CC0-1.0", "CC0 1.0"),
    Template("GPL-2.0", "GNU General Public License, version 2"),
    Template(
        "GPL-2.0",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
    ),
    Template("GPL-2.0", "SPDX-License-Identifier: GPL-2.0"),
    Template("GPL-3.0", "GNU General Public License, version 3"),
    Template(
        "GPL-3.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
    ),
    Template("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    Template(
        "LGPL-3.0",
        "GNU Lesser General Public License as published by the Free Software Foundation, either version 3",
    ),
    Template("MIT", "the MIT License"),
    Template("MIT", "SPDX-License-Identifier: MIT"),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template("MPL-2.0", "Mozilla Public License, v. 2.0"),
    Template("MPL-2.0", "Mozilla Public License Version 2.0"),
    Template("Proprietary", "All rights reserved"),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
