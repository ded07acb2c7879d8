"""Licence names, notice templates and hard negatives for licence detection."""

# Licence names and standard notice phrases, keyed by licence family.
TEMPLATES = {
    "apache": (
        "Apache License, Version 2.0",
        "Apache 2.0 License",
        "Apache Software License",
        "SPDX-License-Identifier: Apache-2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    "mit": (
        "MIT License",
        "MIT Licence",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    "bsd": (
        "BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "BSD-style license",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    "mpl": (
        "Mozilla Public License",
        "SPDX-License-Identifier: MPL",
        "mozilla.org/MPL/2.0",
    ),
    "gpl": (
        "GNU General Public License",
        "GNU GPL",
        "GPLv2 license",
        "GPLv3 license",
        "SPDX-License-Identifier: GPL",
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "SPDX-License-Identifier: LGPL",
    ),
    "agpl": (
        "GNU Affero General Public License",
        "GNU AGPL",
        "SPDX-License-Identifier: AGPL",
    ),
    "cc-by": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0",
        "Creative Commons Attribution License",
        "creativecommons.org/licenses/by/4.0",
    ),
    "cc-by-sa": (
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "creativecommons.org/licenses/by-sa",
    ),
    "cc-by-nd": (
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "creativecommons.org/licenses/by-nd",
    ),
    "cc-by-nc": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "creativecommons.org/licenses/by-nc",
    ),
    "public-domain": (
        "CC0 1.0",
        "released into the public domain",
        "dedicated to the public domain",
        "SPDX-License-Identifier: Unlicense",
    ),
    "proprietary": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "Proprietary and confidential",
    ),
}

# This family's phrases also appear at the top of open licence notices, so open licences take precedence over it.
PROPRIETARY = "proprietary"

# Phrases that commonly precede or follow a licence name.
NOTICE_PREFIXES = (
    "Licensed under",
    "Licensed under the",
    "Released under the",
    "Distributed under the terms of the",
    "This work is licensed under the",
    "This work is licensed under a",
    "Text is available under the",
    "Use of this source code is governed by a",
    "you can redistribute it and/or modify it under the terms of the",
    "Copyright (c) 2020 the authors.",
    "License:",
)
NOTICE_SUFFIXES = (
    "version 2",
    "version 3",
    "2.0",
    "3.0",
    "4.0",
    "4.0 International License",
    "or (at your option) any later version",
    "as published by the Free Software Foundation",
    "See the LICENSE file for details",
)

# Synthetic sentences that share words with licence notices but do not grant a licence.
HARD_NEGATIVES = (
    "You need a driving license to rent a car",
    "The general public has the right to know",
    "All seats in this row are reserved",
    "All human rights are universal",
    "They studied at MIT",
    "Wir kommen mit dem Zug, alle sind da",
    "The Apache web server is at version 2.4",
    "The gnu is a large antelope",
    "BSD is a family of operating systems",
    "Mozilla makes a browser",
    "The House of Commons praised the creative industries",
    "The public library registered a new domain",
    "Please cc me by 4 o'clock",
    "Permission to land was granted and entry is free of charge",
    "The report is confidential",
    "Tous les jours, todos los días",
)
