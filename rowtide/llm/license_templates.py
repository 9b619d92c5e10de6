"""Training data for the licence classifier: standard notices and hard negatives."""

# Common one-line statements and excerpts from the standard notices, keyed by licence family.
TEMPLATES = {
    "agpl": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation.",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (
        "Licensed under the BSD 3-Clause License.",
        "Distributed under the BSD License.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
        "International License.",
    ),
    "gpl": (
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GPL license.",
        "SPDX-License-Identifier: GPL-3.0",
        "You can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this "
        "program.",
    ),
    "isc": (
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-2.1",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation.",
    ),
    "mit": (
        "Licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "mpl": (
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of "
        "the publisher.",
    ),
    "public-domain": (
        "This work is dedicated to the public domain.",
        "Licensed under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
        "This is free and unencumbered software released into the public domain.",
    ),
}

# Words that notices use interchangeably, mapped to their canonical form.
SYNONYMS = {
    "available": "licensed",
    "distributed": "licensed",
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
}

# Examples of the unknown class: ordinary uses of licence vocabulary, and unsupported licences.
HARD_NEGATIVES = (
    "You need a valid license to drive a car.",
    "The restaurant is licensed to sell wine and beer.",
    "She studied computer science at MIT.",
    "The Apache web server is running on this machine.",
    "The general public may attend all meetings free of charge.",
    "All seats in the first row are reserved.",
    "Everyone has the same rights under the law.",
    "Version 2.0 of the software was released last week.",
    "This work is part of an international study.",
    "The prisoner was released under the terms of the treaty.",
    "The GNU compiler is installed along with this program.",
    "You may obtain a copy of the report from the publisher.",
    "Permission was granted to build a house on the commons.",
    "The source code and documentation files are in this folder.",
    "Licensed under the Eclipse Public License 2.0.",
    "Distributed under the Boost Software License, Version 1.0.",
    "This work is licensed under the Open Government Licence.",
    "Licensed under the Artistic License.",
    "SPDX-License-Identifier: Zlib",
)
