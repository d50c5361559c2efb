"""Wording of common licence notices, by licence family.

Each entry is a notice as projects put it into files and pages, or the sentence
of the licence text that gives it away.  A classifier learns the families from
them, and they are the templates that a prediction is compared with.
"""

NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache License 2.0.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This software is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "BSD": [
        "Distributed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
    ],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-NC-SA": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-ND": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "Public domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0.",
    ],
}

#: Words that turn one family's notice into another licence's.
NOT_IN = {
    "GPL": ["affero", "lesser"],
    "LGPL": ["affero"],
    "CC-BY": ["noncommercial", "sharealike", "noderivatives", "noderivs", "nc", "sa", "nd"],
    "CC-BY-NC": ["sharealike", "noderivatives", "noderivs", "sa", "nd"],
    "CC-BY-SA": ["noncommercial", "noderivatives", "noderivs", "nc", "nd"],
    "CC-BY-ND": ["noncommercial", "sharealike", "nc", "sa"],
    "CC-BY-NC-SA": ["noderivatives", "noderivs", "nd"],
    "CC-BY-NC-ND": ["sharealike", "sa"],
}

#: Sentences that share words with notices but grant nothing.
LOOK_ALIKES = [
    "She renewed her driving license last week.",
    "The Apache helicopter landed near the base.",
    "He studied at MIT and later taught there.",
    "All rights reserved.",
    "Permission to park is granted at the gate.",
    "The software is free for the first month.",
    "The general public is invited to the opening.",
    "Version 2.0 of the report was published in May.",
    "The work is of great value to the public.",
    "Creative people share common goals.",
    "The terms of the agreement are under review.",
    "A license fee is charged for each copy.",
]
