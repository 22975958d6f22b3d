"""Training data for the license scanner."""

# Standard notices and opening clauses of public licenses, by family.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Distributed under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed to the Apache Software Foundation under one or more contributor license agreements.",
    ),
    "BSD": (
        "Distributed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met.",
    ),
    "GPL": (
        "Licensed under the GNU General Public License.",
        "This software is distributed under the GNU General Public License, version 2 or later.",
        "Released under the GPL.",
        "SPDX-License-Identifier: GPL-3.0",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation.",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License.",
        "Released under the LGPL.",
        "SPDX-License-Identifier: LGPL-2.1",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation.",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License.",
        "SPDX-License-Identifier: AGPL-3.0",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation.",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "public-domain": (
        "This work is dedicated to the public domain.",
        "This work is marked with CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential: unauthorized copying is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Synthetic sentences that share words with the notices but do not name a license from a known family.
HARD_NEGATIVES = (
    "This is the work of a day, and it was to be done with all that they had in the house or on the road.",
    "They studied at MIT and later taught at a public school.",
    "The Apache web server was updated to version 2.0 in the spring.",
    "A driving license is issued under the terms of the road traffic act.",
    "The general public may visit the gnu at the zoo free of charge.",
    "All seats are reserved, and human rights are the subject of the talk.",
    "The film was released under a different title by an international distributor.",
    "The bar is licensed to serve wine, provided that the conditions of the permit are met.",
    "Mozilla published the source code of a new version for BSD and other systems.",
    "The House of Commons gave permission for a creative use of the domain.",
    "Send the files by mail and cc the project lead by 4.",
    "Licensed under the Example Corporation License, Version 1.0.",
    "Released under the terms of a custom license.",
    "This work is licensed under a separate agreement.",
    "SPDX-License-Identifier: Other-1.0",
)
